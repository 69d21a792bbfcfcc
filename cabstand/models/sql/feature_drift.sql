WITH cells AS (
    SELECT feature, value, date_trunc('week', pickup_date)::DATE AS week_start,
        pickup_date BETWEEN '2024-01-01' AND '2024-01-31' AS in_baseline
    FROM training_data
    UNPIVOT (value FOR feature IN (trip_distance, trip_duration_minutes, speed_mph, target_total_amount))
), baselines AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM cells WHERE in_baseline GROUP BY 1
), binnings AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM baselines
), binned AS (
    SELECT *, len([edge FOR edge IN edges IF edge < value]) AS own_bin, unnest(range(10)) AS bin
    FROM cells JOIN binnings USING (feature)
), weeks AS (
    SELECT feature, week_start, bin, count(*) AS row_count,
        (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS w
    FROM binned
    GROUP BY 1, 2, 3
), baseline AS (
    SELECT feature, bin, (count(*) FILTER (own_bin = bin) + 0.5) / (count(*) + 5) AS b
    FROM binned
    WHERE in_baseline
    GROUP BY 1, 2
)
SELECT feature, week_start, row_count, sum((w - b) * ln(w / b)) AS psi, psi > 0.2 AS drifted
FROM weeks JOIN baseline USING (feature, bin)
GROUP BY 1, 2, 3
