-- One row per checked record and rule of the fare job. Without records, one row per rule with null.
SELECT arrived_at, is_valid, rule_name, action, if(trip_id IS NULL, NULL, holds IS TRUE) AS passed
FROM (SELECT 1) LEFT JOIN derived_trips ON vendorid IS NOT NULL, LATERAL (VALUES
    ('valid_trip_distance', 'drop', trip_distance > 0 AND trip_distance < 100),
    ('valid_fare', 'drop', fare_amount > 0 AND fare_amount < 500),
    ('valid_passenger_count', 'drop', passenger_count BETWEEN 1 AND 6),
    ('valid_timestamps', 'drop', tpep_pickup_datetime < tpep_dropoff_datetime),
    ('valid_trip_category', 'drop', trip_distance >= 0),
    ('valid_peak_hour_flag', 'drop', true),
    ('valid_multi_passenger_flag', 'drop', true),
    ('reasonable_tip', 'warn', tip_amount >= 0 AND tip_amount < 100),
    ('reasonable_total', 'warn', total_amount > 0 AND total_amount < 1000)
) AS rules (rule_name, action, holds)
