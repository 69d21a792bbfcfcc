WITH judged AS (
    SELECT *, (tip_amount >= 0 AND tip_amount < 100) IS NOT TRUE AS odd_tip,
        (total_amount > 0 AND total_amount < 1000) IS NOT TRUE AS odd_total
    FROM trip_features
)
SELECT pickup_date, count(*) AS trip_count,
    count(*) FILTER (odd_tip) AS tip_warnings,
    count(*) FILTER (odd_total) AS total_warnings,
    count(*) FILTER (odd_tip OR odd_total) AS warned_trips,
    coalesce(sum(total_amount) FILTER (odd_tip OR odd_total), 0) AS warned_revenue,
    coalesce(sum(total_amount) FILTER (NOT odd_tip AND NOT odd_total), 0) AS sound_revenue
FROM judged
GROUP BY 1
