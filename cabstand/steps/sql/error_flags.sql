SELECT trip_id, prediction_error, high_error_flag, under_prediction_flag, over_prediction_flag
FROM scored_trips SEMI JOIN training_data USING (trip_id)
