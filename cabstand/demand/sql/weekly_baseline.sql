-- What a forecast is measured by: the week's actual counts, and the ten weeks' means before it.
WITH earlier AS (
    SELECT pickup_zone, dayofweek(hour_start) AS weekday, hour(hour_start) AS hour,
        avg(trip_count) AS baseline_trips
    FROM gap_free_hours
    WHERE hour_start < '2024-03-11'
    GROUP BY 1, 2, 3
    QUALIFY sum(baseline_trips) OVER (PARTITION BY pickup_zone) > 0
)
SELECT h.pickup_zone, hour_start, trip_count AS actual_trips, baseline_trips
FROM gap_free_hours h
JOIN earlier e ON e.pickup_zone = h.pickup_zone
    AND e.weekday = dayofweek(hour_start) AND e.hour = hour(hour_start)
WHERE hour_start >= '2024-03-11'
