WITH days AS (
    SELECT pickup_date, count(*) AS row_count, sqrt(avg(prediction_error ** 2)) AS rmse,
        avg(absolute_error) AS mae, avg(prediction_error) AS bias,
        if(min(total_amount) < max(total_amount), 1 - rmse ** 2 / var_pop(total_amount), NULL) AS r2
    FROM scored_test_rows
    GROUP BY 1
)
SELECT *,
    (SELECT sqrt(avg(prediction_error ** 2)) FROM scored_test_rows t
     WHERE t.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date) AS rmse_7d,
    rmse > 20 AS alert
FROM days d
