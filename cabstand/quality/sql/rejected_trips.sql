SELECT trip_id, source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, fare_amount,
    if(vendorid IS NULL, 'missing_vendor', concat_ws(',',
        if(trip_distance > 0 AND trip_distance < 100, NULL, 'valid_trip_distance'),
        if(fare_amount > 0 AND fare_amount < 500, NULL, 'valid_fare'),
        if(passenger_count BETWEEN 1 AND 6, NULL, 'valid_passenger_count'),
        if(tpep_pickup_datetime < tpep_dropoff_datetime, NULL, 'valid_timestamps'),
        if(trip_distance >= 0, NULL, 'valid_trip_category'))) AS reasons,
    len(string_split(reasons, ','))::INT AS reason_count
FROM derived_trips
WHERE NOT is_valid
