WITH records AS (
    SELECT *, count(*) AS copies FROM plausible_trips GROUP BY ALL
), judged AS (
    SELECT r.*,
        CASE WHEN r.trip_id = s.trip_id THEN 'kept'
             WHEN r.tpep_dropoff_datetime = s.tpep_dropoff_datetime
                  AND r.dolocationid IS NOT DISTINCT FROM s.dolocationid THEN 'resent'
             ELSE 'merged' END AS fate
    FROM records r
    JOIN clean_trips s ON r.tpep_pickup_datetime = s.tpep_pickup_datetime
        AND r.pulocationid IS NOT DISTINCT FROM s.pulocationid
)
SELECT tpep_pickup_datetime::DATE AS pickup_date, sum(copies)::BIGINT AS input_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (fate = 'resent') AS resent_trips, count(*) FILTER (fate = 'merged') AS merged_trips,
    coalesce(sum(fare_amount) FILTER (fate = 'merged'), 0) AS merged_fare
FROM judged
GROUP BY 1
