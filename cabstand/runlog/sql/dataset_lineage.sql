WITH RECURSIVE latest AS (
    SELECT job_id, flow_name, body ->> '$.input_datasets[*]' AS inputs
    FROM parsed_events
    WHERE event_type = 'flow_definition' AND flow_name IS NOT NULL
        AND json_type(body, '$.input_datasets') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY job_id, flow_name ORDER BY event_time DESC, event_id DESC) = 1
), edges AS (
    SELECT DISTINCT job_id, flow_name AS dataset, upstream
    FROM latest, unnest(inputs) AS listed (upstream)
    WHERE upstream IS NOT NULL
), sizes AS (
    SELECT job_id, count(*) AS datasets FROM latest GROUP BY 1
), walks AS (
    SELECT *, 1 AS hops FROM edges
    UNION
    SELECT w.job_id, w.dataset, e.upstream, w.hops + 1
    FROM walks w
    JOIN edges e ON e.job_id = w.job_id AND e.dataset = w.upstream
    JOIN sizes s ON s.job_id = w.job_id AND w.hops < s.datasets
)
SELECT job_id, dataset, upstream, min(hops) AS hops,
    NOT EXISTS (SELECT 1 FROM edges e WHERE e.job_id = w.job_id AND e.dataset = w.upstream) AS is_source
FROM walks w
WHERE dataset <> upstream
GROUP BY 1, 2, 3
