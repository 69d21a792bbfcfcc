SELECT trip_id, total_amount AS target_total_amount, trip_distance, trip_duration_minutes, speed_mph,
    passenger_count, pickup_hour, pickup_day_of_week, time_of_day, pulocationid, dolocationid,
    is_airport_pickup, is_airport_dropoff, payment_type, ratecodeid, pickup_date, trip_category,
    peak_hour_flag, multi_passenger_flag, is_training
FROM ordinary_trips
