WITH sides AS (
    SELECT 'signed' AS split_rule, is_training, pickup_date, pulocationid, total_amount FROM ordinary_trips
    UNION ALL
    SELECT 'nonnegative', (split_hash % 100 + 100) % 100 < 80, pickup_date, pulocationid, total_amount
    FROM ordinary_trips
)
SELECT split_rule, is_training, count(*) AS row_count,
    count(DISTINCT (pickup_date, pulocationid)) AS group_count,
    count(*) / (SELECT count(*) FROM ordinary_trips) * 100 AS row_pct,
    avg(total_amount) AS target_mean, stddev_samp(total_amount) AS target_std
FROM sides
GROUP BY 1, 2
