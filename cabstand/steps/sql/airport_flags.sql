SELECT trip_id, pulocationid, dolocationid, is_airport_pickup, is_airport_dropoff FROM trip_features
