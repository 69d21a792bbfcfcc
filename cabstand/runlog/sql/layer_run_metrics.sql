WITH runs AS (
    SELECT job_id, update_id, flow_name,
        date_diff('microsecond', min(event_time) FILTER (status = 'STARTING'),
                  max(event_time) FILTER (status = 'COMPLETED')) / 1e6 AS seconds,
        sum(coalesce(num_output_rows, 0)) AS written, sum(coalesce(dropped_records, 0)) AS dropped
    FROM parsed_events
    WHERE event_type = 'flow_progress' AND update_id IS NOT NULL AND flow_name IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT job_id, split_part(flow_name, '_', 1) AS layer, count(*) AS flow_runs,
    count(*) FILTER (seconds >= 0) AS finished_runs,
    avg(seconds) FILTER (seconds >= 0) AS avg_seconds, max(seconds) FILTER (seconds >= 0) AS max_seconds,
    sum(written)::BIGINT AS output_rows, sum(dropped)::BIGINT AS dropped_rows
FROM runs
GROUP BY 1, 2
