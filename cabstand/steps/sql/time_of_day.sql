SELECT trip_id, pickup_hour, time_of_day FROM trip_features
