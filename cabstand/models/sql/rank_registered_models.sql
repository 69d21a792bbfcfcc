SELECT model_name, model_version, count(*) AS row_count,
    sqrt(avg((price - target_total_amount) ** 2 ORDER BY trip_id)) AS rmse,
    avg(abs(price - target_total_amount)) AS mae, avg(price - target_total_amount) AS bias,
    (row_number() OVER (PARTITION BY model_name ORDER BY rmse, registration_id DESC))::INT AS rmse_rank
FROM training_data
JOIN prices_by_request USING (trip_id)
JOIN registry_history USING (registration_id)
WHERE NOT is_training
GROUP BY model_name, model_version, registration_id
