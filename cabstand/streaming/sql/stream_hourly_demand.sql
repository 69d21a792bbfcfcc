SELECT tpep_pickup_datetime::DATE AS date, hour(tpep_pickup_datetime)::INT AS hour,
    pulocationid AS pickup_zone, count(*) AS trip_count,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM clean_trips
GROUP BY 1, 2, 3
