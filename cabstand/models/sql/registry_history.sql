SELECT model_name, model_version,
    if(row_number() OVER (PARTITION BY model_name ORDER BY registered_at DESC, registration_id DESC) = 1,
       'active', 'archived') AS model_status,
    registration_id, registered_at, min(registered_at) OVER same_version AS first_registered_at,
    count(*) OVER same_version AS request_count, description
FROM model_versions
WINDOW same_version AS (PARTITION BY model_name, model_version)
QUALIFY row_number() OVER (same_version ORDER BY registered_at DESC, registration_id DESC) = 1
