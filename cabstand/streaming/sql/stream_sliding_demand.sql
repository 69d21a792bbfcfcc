WITH placed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trip_features
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, pulocationid,
    count(*) AS trip_count, sum(passenger_count)::BIGINT AS passengers, avg(fare_amount) AS avg_fare
FROM placed
GROUP BY 1, 2, 3
