SELECT trip_id, pickup_date, actual_total_amount, predicted_total_amount, prediction_error,
    absolute_error, error_percentage, high_error_flag, under_prediction_flag, over_prediction_flag
FROM scored_trips
