-- Every raw record with the fare job's derived columns, and whether it is a valid trip.
SELECT *,
    date_diff('second', date_trunc('second', tpep_pickup_datetime),
              date_trunc('second', tpep_dropoff_datetime)) / 60 AS trip_duration_minutes,
    CASE WHEN trip_duration_minutes > 0 THEN trip_distance / trip_duration_minutes * 60
         ELSE 0 END AS speed_mph,
    hour(tpep_pickup_datetime)::INT AS pickup_hour,
    (dayofweek(tpep_pickup_datetime) + 1)::INT AS pickup_day_of_week,
    tpep_pickup_datetime::DATE AS pickup_date,
    CASE WHEN pickup_hour BETWEEN 6 AND 11 THEN 'morning'
         WHEN pickup_hour BETWEEN 12 AND 17 THEN 'afternoon'
         WHEN pickup_hour BETWEEN 18 AND 21 THEN 'evening'
         ELSE 'night' END AS time_of_day,
    pulocationid IN (1, 132, 138) AS is_airport_pickup,
    dolocationid IN (1, 132, 138) AS is_airport_dropoff,
    CASE WHEN trip_distance < 2 THEN 'court' WHEN trip_distance < 10 THEN 'moyen'
         ELSE 'long' END AS trip_category,
    if(pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 19, 1, 0) AS peak_hour_flag,
    if(passenger_count > 1, 1, 0) AS multi_passenger_flag,
    coalesce(vendorid IS NOT NULL
             AND trip_distance > 0 AND trip_distance < 100
             AND fare_amount > 0 AND fare_amount < 500
             AND passenger_count BETWEEN 1 AND 6
             AND tpep_pickup_datetime < tpep_dropoff_datetime, false) AS is_valid
FROM taxi_trips
