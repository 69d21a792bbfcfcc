-- Hourly demand of known zones, with the hour as a timestamp.
SELECT pickup_zone, date, hour, date + to_hours(hour) AS hour_start, trip_count
FROM hourly_demand
WHERE pickup_zone IS NOT NULL
