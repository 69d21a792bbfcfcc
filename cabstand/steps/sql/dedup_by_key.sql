SELECT * EXCLUDE (trip_duration_minutes, speed_mph) FROM clean_trips
