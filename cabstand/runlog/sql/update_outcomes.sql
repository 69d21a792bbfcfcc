WITH starts AS (
    SELECT job_id, update_id, min(event_time) AS started_at
    FROM run_events
    WHERE update_id IS NOT NULL
    GROUP BY 1, 2
), endings AS (
    SELECT job_id, update_id, event_time AS ended_at, body ->> '$.state' AS state
    FROM parsed_events
    WHERE event_type = 'update_progress' AND state IN ('COMPLETED', 'FAILED', 'CANCELED')
    QUALIFY row_number() OVER (PARTITION BY job_id, update_id ORDER BY event_time DESC, event_id DESC) = 1
), runs AS (
    SELECT job_id, update_id, started_at, ended_at, coalesce(state, 'UNFINISHED') AS outcome,
        date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds,
        coalesce(duration_seconds > 3600, false) AS overlong,
        row_number() OVER (PARTITION BY job_id ORDER BY started_at, update_id) AS place
    FROM starts LEFT JOIN endings USING (job_id, update_id)
)
SELECT * EXCLUDE (place),
    place - max(if(outcome = 'FAILED', 0, place)) OVER (PARTITION BY job_id ORDER BY place) AS failure_streak
FROM runs
