SELECT trip_id, passenger_count, multi_passenger_flag FROM trip_features
