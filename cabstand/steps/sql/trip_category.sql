SELECT trip_id, trip_distance, trip_category FROM trip_features
