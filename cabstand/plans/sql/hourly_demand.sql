SELECT tpep_pickup_datetime::DATE AS date, hour(tpep_pickup_datetime)::INT AS hour,
    pulocationid AS pickup_zone, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
    avg(trip_distance) AS avg_distance, avg(passenger_count) AS avg_passengers
FROM clean_trips
GROUP BY 1, 2, 3
