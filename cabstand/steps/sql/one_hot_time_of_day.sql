SELECT trip_id, time_of_day, time_morning, time_afternoon, time_evening, time_night
FROM encode_features JOIN (SELECT DISTINCT * FROM training_data) USING (trip_id)
