WITH fitted AS (
    SELECT *,
        try_cast(vendorid AS INT) AS new_vendor,
        try_cast(pulocationid AS INT) AS new_pickup,
        try_cast(dolocationid AS INT) AS new_dropoff,
        if(passenger_count = floor(passenger_count), try_cast(passenger_count AS BIGINT), NULL) AS new_count,
        if(ratecodeid = floor(ratecodeid), try_cast(ratecodeid AS BIGINT), NULL) AS new_rate
    FROM legacy_trips
)
SELECT *, NULL::DOUBLE AS surcharge, NULL::VARCHAR AS unfit_columns FROM taxi_trips
UNION ALL
SELECT trip_id, new_vendor, tpep_pickup_datetime, tpep_dropoff_datetime, new_count, trip_distance,
    new_rate, store_and_fwd_flag, new_pickup, new_dropoff, payment_type, fare_amount, extra,
    tip_amount, tolls_amount, NULL, NULL, total_amount, source_file, arrived_at, surcharge,
    nullif(concat_ws(',',
        if(dolocationid IS NOT NULL AND new_dropoff IS NULL, 'dolocationid', NULL),
        if(passenger_count IS NOT NULL AND new_count IS NULL, 'passenger_count', NULL),
        if(pulocationid IS NOT NULL AND new_pickup IS NULL, 'pulocationid', NULL),
        if(ratecodeid IS NOT NULL AND new_rate IS NULL, 'ratecodeid', NULL),
        if(vendorid IS NOT NULL AND new_vendor IS NULL, 'vendorid', NULL)), '')
FROM fitted
