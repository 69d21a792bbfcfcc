WITH predictions AS (
    SELECT 'original' AS formula, original_total_amount AS p, total_amount AS y FROM scored_test_rows
    UNION ALL
    SELECT 'improved', predicted_total_amount, total_amount FROM scored_test_rows
)
SELECT formula, count(y) AS row_count, sqrt(avg((p - y) ** 2)) AS rmse, avg(abs(p - y)) AS mae,
    avg(p - y) AS bias, if(min(y) < max(y), 1 - avg((p - y) ** 2) / var_pop(y), NULL) AS r2,
    if(min(y) < max(y) AND min(p) < max(p), corr(p, y), NULL) AS correlation
FROM (VALUES ('original'), ('improved')) AS formulas (formula)
LEFT JOIN predictions USING (formula)
GROUP BY 1
