SELECT rule_name, action,
    count(*) FILTER (passed) AS passed_records,
    count(*) FILTER (NOT passed) AS failed_records,
    failed_records / nullif(count(passed), 0) * 100 AS fail_pct,
    count(*) FILTER (NOT is_valid) AS dropped_records
FROM rule_verdicts
GROUP BY 1, 2
