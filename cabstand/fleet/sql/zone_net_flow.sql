WITH ends AS (
    SELECT pulocationid AS locationid, tpep_pickup_datetime AS moment, true AS leaves FROM routed_trips
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime, false FROM routed_trips
), hours AS (
    SELECT locationid, moment::DATE AS date, hour(moment)::INT AS hour,
        count(*) FILTER (leaves) AS pickups, count(*) FILTER (NOT leaves) AS dropoffs,
        dropoffs - pickups AS net_inflow
    FROM ends
    GROUP BY 1, 2, 3
)
SELECT *, (sum(net_inflow) OVER (PARTITION BY locationid, date ORDER BY hour))::BIGINT AS running_net
FROM hours
