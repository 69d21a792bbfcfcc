SELECT trip_id, passenger_count, if(passenger_count > 8, 'valid_passengers', '') AS warnings
FROM clean_trips
