WITH spans AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS began,
        date_trunc('second', tpep_dropoff_datetime) AS ended
    FROM trip_features
    WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180
), pieces AS (
    SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start FROM spans
), instants AS (
    SELECT DISTINCT hour_start, greatest(began, hour_start) AS instant FROM pieces
), peaks AS (
    SELECT hour_start, instant AS peak_at, count(*) AS peak_trips
    FROM instants JOIN pieces USING (hour_start)
    WHERE began <= instant AND instant < ended
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_trips DESC, instant) = 1
)
SELECT hour_start, count(*) FILTER (began >= hour_start) AS trips_started, peak_trips, peak_at,
    sum(date_diff('second', greatest(began, hour_start), least(ended, hour_start + INTERVAL 1 HOUR)))::BIGINT
        AS occupied_seconds
FROM pieces JOIN peaks USING (hour_start)
GROUP BY hour_start, peak_trips, peak_at
