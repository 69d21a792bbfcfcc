WITH gains AS (
    SELECT unnest(['all', trip_category]) AS segment,
        abs(original_total_amount - total_amount) - absolute_error AS gain
    FROM scored_test_rows
)
SELECT segment, count(*) AS row_count,
    count(*) FILTER (gain > 1e-6) AS improved_wins, count(*) FILTER (gain < -1e-6) AS original_wins,
    avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS std_error,
    if(std_error >= 1e-9, mean_gain / std_error, NULL) AS t_statistic,
    CASE WHEN t_statistic > 1.96 THEN 'improved' WHEN t_statistic < -1.96 THEN 'original'
         ELSE 'undecided' END AS verdict
FROM gains
GROUP BY 1
