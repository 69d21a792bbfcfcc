SELECT *
FROM year_trips
WHERE passenger_count > 0 AND trip_distance > 0.1 AND fare_amount > 0
    AND tpep_pickup_datetime < tpep_dropoff_datetime
