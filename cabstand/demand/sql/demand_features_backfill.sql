SELECT pickup_zone, day::DATE AS as_of,
    avg(trip_count) AS demand_mean, stddev_samp(trip_count) AS demand_std,
    max(trip_count) FILTER (date >= day::DATE - 7) AS demand_last_7d_max,
    avg(trip_count) FILTER (date >= day::DATE - 7) AS demand_last_7d_avg
FROM range(DATE '2024-01-01', DATE '2024-03-18', INTERVAL 1 DAY) AS calendar (day)
JOIN zone_hours ON date BETWEEN DATE '2024-01-01' AND day::DATE
GROUP BY 1, 2
