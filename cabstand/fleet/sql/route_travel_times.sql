SELECT pulocationid, dolocationid, time_of_day, count(*) AS trip_count,
    quantile_cont(trip_duration_minutes, 0.1) AS p10_minutes,
    quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
    quantile_cont(trip_duration_minutes, 0.95) AS p95_minutes,
    median_minutes / min(median_minutes) OVER (PARTITION BY pulocationid, dolocationid) AS slowdown
FROM routed_trips
WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180
GROUP BY 1, 2, 3
HAVING count(*) >= 5
