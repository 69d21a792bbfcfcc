WITH placed AS (
    SELECT *, date_trunc('month', pickup_date)::DATE AS month_start
    FROM trip_features LEFT JOIN taxi_zones ON locationid = pulocationid
)
SELECT CASE grouping(month_start, borough, pulocationid)
        WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
    month_start, borough, pulocationid, count(*) AS trip_count,
    count(*) FILTER (is_airport_pickup OR is_airport_dropoff) AS airport_trips,
    sum(total_amount) AS total_revenue
FROM placed
GROUP BY ROLLUP (month_start, borough, pulocationid)
HAVING count(*) > 0
