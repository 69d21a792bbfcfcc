WITH vendors AS (
    SELECT pickup_date, vendorid, count(*) AS trip_count, quantile_disc(level, 0.5) AS price_level,
        min(price_level) OVER (PARTITION BY pickup_date) AS cheapest
    FROM metered_price_levels
    GROUP BY 1, 2
    HAVING count(*) >= 10
)
SELECT * EXCLUDE (cheapest), (price_level - cheapest) / nullif(cheapest, 0) * 100 AS markup_pct,
    coalesce(markup_pct > 10, false) AS alert
FROM vendors
