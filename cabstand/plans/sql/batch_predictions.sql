SELECT trip_id, trip_distance, trip_duration_minutes, trip_category, peak_hour_flag,
    multi_passenger_flag, pickup_hour, time_of_day, is_airport_pickup, is_airport_dropoff,
    passenger_count, actual_total_amount, predicted_total_amount, prediction_error, absolute_error,
    error_percentage, high_error_flag, under_prediction_flag, over_prediction_flag
FROM scored_test_rows
ORDER BY trip_id
LIMIT 1000
