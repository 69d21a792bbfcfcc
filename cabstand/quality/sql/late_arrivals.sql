WITH delays AS (
    SELECT pickup_date, (arrived_at::DATE - pickup_date)::INT AS delay,
        count(*) OVER (PARTITION BY pickup_date ORDER BY arrived_at::DATE) AS arrived_by_then,
        count(*) OVER (PARTITION BY pickup_date) AS trips
    FROM trip_features
)
SELECT pickup_date, count(*) AS trip_count, count(*) FILTER (delay > 2) AS late_trips,
    late_trips / trip_count * 100 AS late_pct, count(DISTINCT delay) AS delivery_days,
    min(delay) FILTER (arrived_by_then * 100 >= trips * 99) AS days_to_99_pct,
    max(delay) AS max_delay_days
FROM delays
GROUP BY 1
