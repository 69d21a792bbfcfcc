SELECT dimension, coalesce(value, 'missing') AS segment, count(*) AS row_count,
    sqrt(avg(prediction_error ** 2)) AS rmse, avg(absolute_error) AS mae, avg(prediction_error) AS bias,
    avg(high_error_flag) * 100 AS high_error_pct, avg(under_prediction_flag) * 100 AS under_pct,
    sum(prediction_error ** 2) / (SELECT nullif(sum(prediction_error ** 2), 0) FROM scored_test_rows) * 100
        AS squared_error_pct
FROM scored_test_rows, LATERAL (VALUES
    ('trip_category', trip_category),
    ('time_of_day', time_of_day),
    ('peak_hour_flag', peak_hour_flag::VARCHAR),
    ('is_airport_pickup', is_airport_pickup::VARCHAR),
    ('payment_type', payment_type::VARCHAR),
    ('ratecodeid', ratecodeid::VARCHAR),
    ('pulocationid', pulocationid::VARCHAR)
) AS attributes (dimension, value)
GROUP BY 1, 2
