WITH listed AS (
    SELECT *, unnest(json_extract(body, '$.expectations[*]')) AS entry
    FROM parsed_events
    WHERE event_type = 'flow_progress'
), entries AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, flow_name, job_id,
        entry ->> '$.name' AS rule_name,
        if(json_type(entry, '$.passed_records') LIKE '%BIGINT', entry ->> '$.passed_records', '0')::BIGINT AS passed,
        if(json_type(entry, '$.failed_records') LIKE '%BIGINT', entry ->> '$.failed_records', '0')::BIGINT AS failed
    FROM listed
)
SELECT week_start, flow_name, rule_name,
    sum(passed)::BIGINT AS passed_records, sum(failed)::BIGINT AS failed_records,
    failed_records / nullif(passed_records + failed_records, 0) * 100 AS fail_pct,
    count(DISTINCT job_id) AS job_count, count(DISTINCT job_id) FILTER (failed > 0) AS failing_jobs
FROM entries
WHERE rule_name IS NOT NULL
GROUP BY 1, 2, 3
