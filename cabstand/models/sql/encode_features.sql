SELECT trip_id, is_training, target_total_amount,
    (time_of_day = 'morning')::DOUBLE AS time_morning,
    (time_of_day = 'afternoon')::DOUBLE AS time_afternoon,
    (time_of_day = 'evening')::DOUBLE AS time_evening,
    (time_of_day = 'night')::DOUBLE AS time_night,
    if(payment_type = 1, 1, 0)::DOUBLE AS payment_credit,
    if(payment_type = 2, 1, 0)::DOUBLE AS payment_cash,
    if(payment_type BETWEEN 3 AND 5, 1, 0)::DOUBLE AS payment_other,
    is_airport_pickup::DOUBLE AS airport_pickup_flag,
    is_airport_dropoff::DOUBLE AS airport_dropoff_flag,
    least(trip_distance / 50, 1) AS trip_distance_norm,
    least(trip_duration_minutes / 120, 1) AS trip_duration_norm,
    least(speed_mph / 60, 1) AS speed_norm
FROM training_data
