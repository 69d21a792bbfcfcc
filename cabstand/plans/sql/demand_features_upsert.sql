WITH early_hours AS (
    SELECT pulocationid AS pickup_zone, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
        count(DISTINCT tpep_pickup_datetime) AS trips
    FROM plausible_trips
    WHERE arrived_at < '2024-03-11' AND tpep_pickup_datetime >= '2024-01-01' AND pulocationid IS NOT NULL
    GROUP BY 1, 2
), published AS (
    SELECT pickup_zone, avg(trips), stddev_samp(trips),
        max(trips) FILTER (hour_start >= '2024-03-03'), avg(trips) FILTER (hour_start >= '2024-03-03')
    FROM early_hours
    GROUP BY 1
), changed AS (
    SELECT pulocationid AS pickup_zone
    FROM clean_trips
    WHERE arrived_at >= '2024-03-11' AND tpep_pickup_datetime >= '2024-01-01'
)
SELECT *, DATE '2024-03-17' AS as_of,
    if(pickup_zone IN (SELECT pickup_zone FROM published), 'updated', 'inserted') AS last_action
FROM zone_demand_statistics SEMI JOIN changed USING (pickup_zone)
UNION ALL
SELECT *, DATE '2024-03-10', 'kept' FROM published ANTI JOIN changed USING (pickup_zone)
