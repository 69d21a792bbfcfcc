SELECT trip_id, tip_amount > 5 AS high_tip, isodow(pickup_date) >= 6 AS is_weekend,
    ['winter', 'spring', 'summer', 'autumn'][month(pickup_date) % 12 // 3 + 1] AS season,
    if(time_of_day = 'morning', trip_distance, 0) AS distance_morning,
    if(time_of_day = 'afternoon', trip_distance, 0) AS distance_afternoon,
    if(time_of_day = 'evening', trip_distance, 0) AS distance_evening,
    if(time_of_day = 'night', trip_distance, 0) AS distance_night,
    trip_distance * trip_distance AS distance_squared,
    trip_duration_minutes * trip_duration_minutes AS duration_squared,
    trip_distance * trip_duration_minutes AS distance_times_duration
FROM trip_features
