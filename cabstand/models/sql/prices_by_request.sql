-- Every valid trip priced with the weights of every registration request.
SELECT DISTINCT trip_id, request.registration_id,
    coalesce(request.weights.intercept, 0)
    + coalesce(request.weights.per_mile, 0) * trip_distance
    + coalesce(request.weights.per_minute, 0) * trip_duration_minutes
    + if(time_of_day = 'evening', coalesce(request.weights.evening, 0), 0)
    + if(time_of_day = 'night', coalesce(request.weights.night, 0), 0)
    + if(is_airport_pickup, coalesce(request.weights.airport_pickup, 0), 0)
    + if(is_airport_dropoff, coalesce(request.weights.airport_dropoff, 0), 0)
    + coalesce(request.weights.per_passenger, 0) * passenger_count
    + if(peak_hour_flag = 1, coalesce(request.weights.peak_per_mile, 0) * trip_distance, 0)
    + if(trip_distance >= 10, coalesce(request.weights.long_trip, 0), 0) AS price
FROM (SELECT *, unnest((SELECT list(m) FROM model_versions m)) AS request FROM trip_features)
