WITH requests AS (
    SELECT * FROM model_versions WHERE model_name = 'taxi_fare_prediction_model'
), timeline AS (
    SELECT * FROM requests QUALIFY row_number() OVER (PARTITION BY registered_at ORDER BY registration_id DESC) = 1
), days AS (
    SELECT pickup_date, registration_id, model_version, count(*) AS row_count,
        sqrt(avg((price - total_amount) ** 2)) AS rmse, avg(abs(price - total_amount)) AS mae,
        avg(price - total_amount) AS bias,
        if(min(total_amount) < max(total_amount), 1 - rmse ** 2 / var_pop(total_amount), NULL) AS r2
    FROM ordinary_trips
    ASOF JOIN timeline ON tpep_pickup_datetime >= registered_at
    JOIN prices_by_request USING (trip_id, registration_id)
    GROUP BY 1, 2, 3
), baselines AS (
    SELECT registration_id, sqrt(avg((price - total_amount) ** 2)) AS baseline_rmse
    FROM ordinary_trips JOIN prices_by_request USING (trip_id) JOIN requests USING (registration_id)
    WHERE tpep_pickup_datetime >= registered_at - INTERVAL 168 HOUR AND tpep_pickup_datetime < registered_at
    GROUP BY 1
)
SELECT days.*, baseline_rmse, rmse > 20 AS high_error, coalesce(rmse > baseline_rmse * 1.25, false) AS drifted
FROM days LEFT JOIN baselines USING (registration_id)
