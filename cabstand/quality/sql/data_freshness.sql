SELECT max(pickup_date) AS latest_date, count(*) AS total_records,
    max(pickup_date) FILTER (tpep_pickup_datetime <= arrived_at) AS latest_plausible_date,
    max(arrived_at) AS last_arrived_at,
    date_diff('microsecond', last_arrived_at, TIMESTAMP '2024-03-20') / 3.6e9 AS hours_since_arrival
FROM trip_features
