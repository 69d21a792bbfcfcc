WITH weekly AS (
    SELECT date_trunc('week', pickup_date)::DATE AS week_start, pulocationid, dolocationid,
        count(*) AS trip_count,
        sum(trip_distance) / nullif(sum(trip_duration_minutes), 0) * 60 AS overall_mph
    FROM routed_trips
    GROUP BY 1, 2, 3
)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY trip_count DESC, pulocationid, dolocationid))::INT
        AS route_rank,
    pulocationid, dolocationid, p.zone_name AS pickup_zone_name, d.zone_name AS dropoff_zone_name,
    trip_count, trip_count / sum(trip_count) OVER (PARTITION BY week_start) * 100 AS trip_pct, overall_mph
FROM weekly
LEFT JOIN taxi_zones p ON p.locationid = pulocationid
LEFT JOIN taxi_zones d ON d.locationid = dolocationid
QUALIFY route_rank <= 10
