-- The true numbers that the route sketches estimate.
WITH days AS (
    SELECT pickup_date, count(*) AS trip_count FROM routed_trips GROUP BY 1
), served AS (
    SELECT DISTINCT pickup_date AS served_on, [pulocationid, dolocationid] AS route FROM routed_trips
)
SELECT pickup_date, trip_count,
    count(DISTINCT route) FILTER (served_on = pickup_date) AS routes_day,
    count(DISTINCT route) FILTER (served_on >= pickup_date - 6) AS routes_7d,
    count(DISTINCT route) AS routes_to_date
FROM days JOIN served ON served_on <= pickup_date
GROUP BY 1, 2
