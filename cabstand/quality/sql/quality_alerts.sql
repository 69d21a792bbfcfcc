WITH days AS (
    SELECT arrived_at::DATE AS arrival_date, rule_name,
        count(*) AS checked, count(*) FILTER (NOT passed) AS failed
    FROM rule_verdicts
    WHERE passed IS NOT NULL AND rule_name NOT IN (
        'valid_trip_category', 'valid_peak_hour_flag', 'valid_multi_passenger_flag')
    GROUP BY 1, 2
)
SELECT d.arrival_date, d.rule_name, d.checked AS checked_records, d.failed AS failed_records,
    d.failed / d.checked * 100 AS fail_pct,
    sum(b.failed) / sum(b.checked) * 100 AS baseline_pct,
    coalesce(d.failed >= 10 AND d.failed * sum(b.checked) > 2 * sum(b.failed) * d.checked, false) AS alert
FROM days d
LEFT JOIN days b ON b.rule_name = d.rule_name AND d.arrival_date - b.arrival_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4
