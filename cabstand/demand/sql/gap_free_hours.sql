-- Every hour of the reporting period for each zone with a trip in it.
SELECT pickup_zone, hour_start, coalesce(trip_count, 0) AS trip_count
FROM (
    SELECT pickup_zone,
        unnest(range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-18', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT pickup_zone FROM zone_hours WHERE date BETWEEN '2024-01-01' AND '2024-03-17')
)
LEFT JOIN zone_hours USING (pickup_zone, hour_start)
