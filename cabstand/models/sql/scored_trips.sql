-- Valid trips with the prediction of the original and of the current formula, and the errors.
SELECT *, total_amount AS actual_total_amount,
    3 + 2.5 * trip_distance + 0.5 * trip_duration_minutes
        + if(time_of_day = 'evening', 2, 0) + if(time_of_day = 'night', 3, 0)
        + if(is_airport_pickup, 5, 0) + if(is_airport_dropoff, 5, 0)
        + 0.5::DOUBLE * passenger_count AS original_total_amount,
    original_total_amount + if(peak_hour_flag = 1, 0.8 * trip_distance, 0)
        + if(trip_distance >= 10, 4, 0) AS predicted_total_amount,
    predicted_total_amount - total_amount AS prediction_error,
    abs(prediction_error) AS absolute_error,
    absolute_error / nullif(total_amount, 0) * 100 AS error_percentage,
    if(absolute_error > 10, 1, 0) AS high_error_flag,
    if(prediction_error < 0, 1, 0) AS under_prediction_flag,
    if(prediction_error > 0, 1, 0) AS over_prediction_flag
FROM trip_features
