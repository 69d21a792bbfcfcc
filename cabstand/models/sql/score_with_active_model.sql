WITH timeline AS (
    SELECT * FROM model_versions
    WHERE model_name = 'taxi_fare_prediction_model'
    QUALIFY row_number() OVER (PARTITION BY registered_at ORDER BY registration_id DESC) = 1
)
SELECT trip_id, registration_id, model_version, price AS predicted_total_amount,
    total_amount AS actual_total_amount
FROM trip_features
ASOF LEFT JOIN timeline ON tpep_pickup_datetime >= registered_at
LEFT JOIN prices_by_request USING (trip_id, registration_id)
