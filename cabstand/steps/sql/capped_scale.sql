SELECT trip_id, trip_distance, trip_duration_minutes, speed_mph,
    trip_distance_norm, trip_duration_norm, speed_norm
FROM encode_features JOIN (SELECT DISTINCT * FROM training_data) USING (trip_id)
