SELECT trip_id, actual_total_amount, predicted_total_amount, prediction_error, absolute_error,
    error_percentage
FROM scored_trips SEMI JOIN training_data USING (trip_id)
