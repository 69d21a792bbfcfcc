WITH learned AS (SELECT * FROM training_data WHERE is_training),
size AS (SELECT nullif(count(*), 0) AS n FROM learned),
pickups AS (SELECT pulocationid, count(*) AS pickup_trips FROM learned GROUP BY 1),
dropoffs AS (SELECT dolocationid, count(*) AS dropoff_trips FROM learned GROUP BY 1),
routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
        rank() OVER (ORDER BY count(*) DESC) AS route_rank
    FROM learned
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY 1, 2
)
SELECT trip_id, is_training,
    if(pulocationid IS NULL, NULL, coalesce(pickup_trips, 0)) / (SELECT n FROM size) AS pickup_popularity,
    if(dolocationid IS NULL, NULL, coalesce(dropoff_trips, 0)) / (SELECT n FROM size) AS dropoff_popularity,
    if(pulocationid IS NULL OR dolocationid IS NULL, NULL, coalesce(route_trips, 0)) / (SELECT n FROM size)
        AS route_popularity,
    route_rank
FROM training_data
LEFT JOIN pickups USING (pulocationid)
LEFT JOIN dropoffs USING (dolocationid)
LEFT JOIN routes USING (pulocationid, dolocationid)
