SELECT trip_id, pickup_hour, peak_hour_flag FROM trip_features
