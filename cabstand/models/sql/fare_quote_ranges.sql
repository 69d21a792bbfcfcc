WITH misses AS (
    SELECT trip_category, time_of_day, is_training, floor(-prediction_error * 100 + 0.5) AS cents
    FROM scored_trips
    JOIN (SELECT DISTINCT trip_id, is_training FROM ordinary_trips) USING (trip_id)
), quotes AS (
    SELECT trip_category, time_of_day, count(*) AS train_rows,
        list(cents ORDER BY cents)[(train_rows + 19) // 20] AS low,
        list(cents ORDER BY cents)[(19 * train_rows + 19) // 20] AS high
    FROM misses
    WHERE is_training
    GROUP BY 1, 2
)
SELECT trip_category, time_of_day, train_rows, low / 100 AS low_offset, high / 100 AS high_offset,
    count(*) FILTER (NOT is_training) AS test_rows,
    count(*) FILTER (NOT is_training AND cents BETWEEN low AND high) / nullif(test_rows, 0) * 100
        AS covered_pct
FROM quotes
JOIN misses USING (trip_category, time_of_day)
GROUP BY 1, 2, 3, 4, 5
