SELECT trip_id, trip_distance, trip_duration_minutes, speed_mph FROM trip_features
