SELECT trip_category,
    (row_number() OVER (PARTITION BY trip_category ORDER BY absolute_error DESC, trip_id))::INT AS error_rank,
    trip_id, trip_distance, ratecodeid, fare_amount, tip_amount, tolls_amount,
    actual_total_amount, predicted_total_amount, prediction_error
FROM (SELECT DISTINCT * FROM scored_test_rows)
QUALIFY error_rank <= 100
