SELECT trip_id, is_airport_pickup, is_airport_dropoff, airport_pickup_flag, airport_dropoff_flag
FROM encode_features JOIN (SELECT DISTINCT * FROM training_data) USING (trip_id)
