SELECT h.pickup_zone, h.date, h.hour, h.trip_count,
    coalesce(sum(earlier.trip_count), 0) / 4 AS usual_trips,
    h.trip_count / nullif(usual_trips, 0) AS surge_ratio
FROM zone_hours h
LEFT JOIN zone_hours earlier ON earlier.pickup_zone = h.pickup_zone AND earlier.hour = h.hour
    AND h.date - earlier.date IN (7, 14, 21, 28)
WHERE h.date >= '2024-01-29' AND h.trip_count >= 5
GROUP BY 1, 2, 3, 4
HAVING h.trip_count >= 3 * usual_trips
