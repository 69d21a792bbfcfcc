SELECT *,
    lag(trip_count, 1) OVER in_time AS lag_1h,
    lag(trip_count, 24) OVER in_time AS lag_24h,
    lag(trip_count, 168) OVER in_time AS lag_168h,
    avg(trip_count) OVER (in_time ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS mean_prev_24h,
    max(trip_count) OVER (in_time ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS max_prev_168h
FROM gap_free_hours
WINDOW in_time AS (PARTITION BY pickup_zone ORDER BY hour_start)
