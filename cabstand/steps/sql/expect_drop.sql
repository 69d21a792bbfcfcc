SELECT * FROM trip_features
