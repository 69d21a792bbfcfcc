WITH baseline AS (
    SELECT prediction_error AS x FROM scored_test_rows WHERE pickup_date BETWEEN '2024-01-01' AND '2024-01-31'
), later AS (
    SELECT date_trunc('week', pickup_date)::DATE AS week_start, prediction_error AS x
    FROM scored_test_rows
    WHERE pickup_date NOT BETWEEN '2024-01-01' AND '2024-01-31'
), pooled AS (
    SELECT week_start, x, 1 AS own FROM later
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT week_start) FROM later)), x, 0 FROM baseline
), gaps AS (
    SELECT *, sum(own) OVER up_to / sum(own) OVER whole
        - sum(1 - own) OVER up_to / sum(1 - own) OVER whole AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY week_start), up_to AS (PARTITION BY week_start ORDER BY x)
)
SELECT week_start, sum(own)::BIGINT AS row_count,
    avg(x) FILTER (own = 1) - avg(x) FILTER (own = 0) AS bias_shift,
    max(abs(gap)) AS ks_statistic,
    ks_statistic > 1.36 * sqrt(count(*) / (sum(own) * sum(1 - own))) AS drifted
FROM gaps
GROUP BY 1
HAVING sum(1 - own) > 0
