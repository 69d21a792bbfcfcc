SELECT pickup_date, count(DISTINCT pulocationid) AS unique_pickup_locations,
    count(DISTINCT dolocationid) AS unique_dropoff_locations
FROM trip_features
GROUP BY 1
