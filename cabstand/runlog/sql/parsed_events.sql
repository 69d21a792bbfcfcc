-- Each event once, with its details as JSON if they are valid.
SELECT *, if(json_valid(details), details, NULL)::JSON AS body,
    body ->> '$.status' AS status,
    if(json_type(body, '$.num_output_rows') LIKE '%BIGINT',
       try_cast(body ->> '$.num_output_rows' AS BIGINT), NULL) AS num_output_rows,
    if(json_type(body, '$.dropped_records') LIKE '%BIGINT',
       try_cast(body ->> '$.dropped_records' AS BIGINT), NULL) AS dropped_records
FROM (SELECT DISTINCT * FROM run_events)
