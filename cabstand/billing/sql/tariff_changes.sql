WITH days AS (
    SELECT pickup_date, quantile_disc(level, 0.5) AS level
    FROM metered_price_levels
    GROUP BY 1
    HAVING count(*) >= 10
), sides AS (
    SELECT pickup_date,
        (SELECT list(o.level) FROM days o WHERE d.pickup_date - o.pickup_date BETWEEN 1 AND 7) AS earlier,
        (SELECT list(o.level) FROM days o WHERE o.pickup_date - d.pickup_date BETWEEN 0 AND 6) AS later
    FROM days d
)
SELECT pickup_date, list_median(earlier) AS level_before, list_median(later) AS level_after,
    (level_after - level_before) / nullif(level_before, 0) * 100 AS change_pct,
    greatest(list_min(later) - list_max(earlier), list_min(earlier) - list_max(later)) * 100
        > level_before * 2 AS is_tariff_change
FROM sides
WHERE len(earlier) = 7 AND len(later) = 7
