-- Routes between different zones that are driven often enough to plan with, at their median time.
SELECT pulocationid AS from_zone, dolocationid AS to_zone,
    median(round(trip_duration_minutes * 60)) AS seconds
FROM routed_trips
WHERE pulocationid <> dolocationid AND trip_duration_minutes > 0 AND trip_duration_minutes < 180
GROUP BY 1, 2
HAVING count(*) >= 5
