-- The published zone features, without the time of the run.
SELECT pickup_zone, avg(trip_count) AS demand_mean, stddev_samp(trip_count) AS demand_std,
    max(trip_count) FILTER (date >= DATE '2024-03-10') AS demand_last_7d_max,
    avg(trip_count) FILTER (date >= DATE '2024-03-10') AS demand_last_7d_avg
FROM hourly_demand
WHERE date >= DATE '2024-01-01' AND pickup_zone IS NOT NULL
GROUP BY 1
