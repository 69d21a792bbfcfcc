-- What the duration model is measured by: later trips' minutes, and their miles at the earlier pace.
SELECT trip_id, trip_duration_minutes AS actual_minutes,
    trip_distance
        * sum(trip_duration_minutes) FILTER (pickup_date < DATE '2024-03-01') OVER ()
        / sum(trip_distance) FILTER (pickup_date < DATE '2024-03-01') OVER () AS baseline_minutes
FROM trip_features
WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180
QUALIFY pickup_date >= DATE '2024-03-01'
