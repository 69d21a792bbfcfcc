SELECT count(*) AS row_count, avg(absolute_error) AS avg_error,
    max(absolute_error) AS max_error, min(absolute_error) AS min_error,
    quantile_cont(absolute_error, 0.5) AS median_error, quantile_cont(absolute_error, 0.95) AS p95_error
FROM scored_test_rows
