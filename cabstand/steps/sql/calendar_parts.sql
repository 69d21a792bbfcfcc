SELECT trip_id, tpep_pickup_datetime, pickup_hour, pickup_day_of_week, pickup_date
FROM trip_features
