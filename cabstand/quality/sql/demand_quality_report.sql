WITH staged AS (
    SELECT *, false AS is_clean FROM year_trips
    UNION ALL BY NAME
    SELECT *, true AS is_clean FROM clean_trips
)
SELECT rule_name,
    count(*) FILTER (NOT is_clean) AS raw_records,
    count(*) FILTER (NOT is_clean AND holds IS NOT TRUE) AS raw_failed,
    count(*) FILTER (is_clean) AS clean_records,
    count(*) FILTER (is_clean AND holds IS NOT TRUE) AS clean_failed
FROM (SELECT 1) LEFT JOIN staged ON true, LATERAL (VALUES
    ('valid_fare', fare_amount > 0),
    ('valid_distance', trip_distance > 0.1),
    ('valid_passengers', passenger_count BETWEEN 1 AND 8),
    ('valid_timestamp', tpep_pickup_datetime < tpep_dropoff_datetime)
) AS rules (rule_name, holds)
GROUP BY 1
