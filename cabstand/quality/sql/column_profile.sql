-- The outer join keeps every column in the result when there are no trips.
WITH padded AS (
    SELECT t.* FROM (SELECT 1) LEFT JOIN taxi_trips t ON true
), cells AS (
    SELECT trip_id, column_name, value::DOUBLE AS number, value::VARCHAR AS identity
    FROM padded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        vendorid, passenger_count, ratecodeid, pulocationid, dolocationid, payment_type))
    UNION ALL
    SELECT trip_id, column_name, if(isfinite(value), value, NULL) AS number,
        if(number = 0, '0', number::VARCHAR)
    FROM padded UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        trip_distance, fare_amount, extra, tip_amount, tolls_amount, congestion_surcharge,
        airport_fee, total_amount))
)
SELECT column_name, count(trip_id) AS row_count, count(trip_id) - count(number) AS missing_count,
    count(DISTINCT identity) AS distinct_count,
    count(*) FILTER (number = 0) AS zero_count, count(*) FILTER (number < 0) AS negative_count,
    min(number) AS min_value, max(number) AS max_value,
    avg(number) AS mean_value, stddev_samp(number) AS std_value
FROM cells
GROUP BY 1
