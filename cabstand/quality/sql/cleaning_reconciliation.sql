WITH judged AS (
    SELECT pickup_date, is_valid,
        trip_id IN (SELECT trip_id FROM clean_trips)
            AND row_number() OVER (PARTITION BY trip_id) = 1 AS is_clean
    FROM derived_trips
)
SELECT pickup_date, count(*) AS raw_rows,
    count(*) FILTER (is_valid AND is_clean) AS kept_by_both,
    count(*) FILTER (is_valid AND NOT is_clean) AS fare_only,
    count(*) FILTER (NOT is_valid AND is_clean) AS demand_only,
    count(*) FILTER (NOT is_valid AND NOT is_clean) AS kept_by_neither
FROM judged
GROUP BY 1
