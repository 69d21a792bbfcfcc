SELECT event_id, row_number() OVER (ORDER BY event_time DESC, event_id DESC) AS recency_rank,
    job_id, update_id, event_time, flow_name, status, num_output_rows, dropped_records
FROM parsed_events
WHERE event_type = 'flow_progress'
