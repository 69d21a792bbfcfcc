WITH fares AS (
    SELECT trip_id, pulocationid, dolocationid, round(fare_amount * 100)::BIGINT AS fare_cents
    FROM trip_features
), quartiles AS (
    SELECT pulocationid, dolocationid,
        list(fare_cents ORDER BY fare_cents)[(count(*) + 3) // 4] AS q1_cents,
        list(fare_cents ORDER BY fare_cents)[(3 * count(*) + 3) // 4] AS q3_cents
    FROM fares
    GROUP BY 1, 2
    HAVING count(*) >= 5
)
SELECT *,
    CASE WHEN fare_cents < q1_cents - 3 * (q3_cents - q1_cents) THEN 'low'
         WHEN fare_cents > q3_cents + 3 * (q3_cents - q1_cents) THEN 'high' END AS direction
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE direction IS NOT NULL
