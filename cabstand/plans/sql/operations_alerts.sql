WITH known AS (
    SELECT *, body ->> '$.state' AS state FROM parsed_events WHERE event_time <= TIMESTAMP '2024-03-20'
), updates AS (
    SELECT job_id, update_id, min(event_time) + INTERVAL 3600 SECOND AS deadline,
        max({'ended_at': event_time, 'id': event_id, 'state': state}) FILTER (
            event_type = 'update_progress' AND state IN ('COMPLETED', 'FAILED', 'CANCELED')) AS ending
    FROM known
    WHERE update_id IS NOT NULL
    GROUP BY 1, 2
), troubles AS (
    SELECT 'run_failed' AS alert_type, job_id, update_id, ending.ended_at AS raised_at
    FROM updates WHERE ending.state = 'FAILED'
    UNION ALL
    SELECT 'run_timeout', job_id, update_id, deadline
    FROM updates WHERE ending IS NULL OR ending.ended_at > deadline
), renewals AS (
    SELECT 'stale_dataset' AS alert_type, job_id, flow_name, event_time
    FROM known WHERE event_type = 'flow_progress' AND status = 'COMPLETED' AND flow_name IS NOT NULL
    UNION
    SELECT 'stale_trips', NULL, NULL, arrived_at FROM trip_features WHERE arrived_at <= TIMESTAMP '2024-03-20'
), candidates AS (
    SELECT alert_type, job_id, update_id, NULL::VARCHAR AS flow_name, raised_at,
        (SELECT min(u.ending.ended_at) FROM updates u
         WHERE u.job_id = t.job_id AND u.ending.state = 'COMPLETED' AND u.ending.ended_at > t.raised_at
        ) AS resolved_at
    FROM troubles t
    UNION ALL
    SELECT alert_type, job_id, NULL, flow_name, event_time + INTERVAL 36 HOUR,
        lead(event_time) OVER (PARTITION BY alert_type, job_id, flow_name ORDER BY event_time)
    FROM renewals
)
SELECT * FROM candidates
WHERE raised_at <= TIMESTAMP '2024-03-20' AND coalesce(resolved_at > raised_at, true)
