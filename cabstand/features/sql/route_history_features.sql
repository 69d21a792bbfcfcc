WITH pickups AS (
    SELECT DISTINCT trip_id, pulocationid, dolocationid, tpep_pickup_datetime FROM trip_features
), histories AS (
    SELECT t.trip_id, count(h.trip_id) AS history_trips,
        avg(h.trip_duration_minutes) AS history_avg_minutes, avg(h.fare_amount) AS history_avg_fare
    FROM pickups t
    LEFT JOIN trip_features h ON h.pulocationid = t.pulocationid AND h.dolocationid = t.dolocationid
        AND h.trip_duration_minutes > 0 AND h.trip_duration_minutes < 180
        AND h.tpep_dropoff_datetime < t.tpep_pickup_datetime
        AND h.tpep_dropoff_datetime >= t.tpep_pickup_datetime - INTERVAL 672 HOUR
    GROUP BY 1
)
SELECT trip_id, pulocationid, dolocationid, history_trips, history_avg_minutes, history_avg_fare
FROM trip_features JOIN histories USING (trip_id)
