SELECT *,
    date_diff('second', date_trunc('second', tpep_pickup_datetime),
              date_trunc('second', tpep_dropoff_datetime)) / 60 AS trip_duration_minutes,
    trip_distance / (trip_duration_minutes / 60 + 0.1) AS speed_mph
FROM plausible_trips
QUALIFY row_number() OVER (PARTITION BY tpep_pickup_datetime, pulocationid ORDER BY trip_id) = 1
