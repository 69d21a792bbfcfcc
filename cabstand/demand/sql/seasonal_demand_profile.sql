WITH hours AS (
    SELECT pickup_zone, hour_start, trip_count AS trips,
        avg(trip_count) OVER (PARTITION BY pickup_zone) AS zone_mean
    FROM gap_free_hours
)
SELECT pickup_zone, (dayofweek(hour_start) + 1)::INT AS day_of_week, hour(hour_start)::INT AS hour,
    sum(trips)::BIGINT AS trip_count, avg(trips) AS mean_trips,
    min(trips) AS min_trips, max(trips) AS max_trips, avg(trips) / max(zone_mean) AS seasonal_index
FROM hours
GROUP BY 1, 2, 3
