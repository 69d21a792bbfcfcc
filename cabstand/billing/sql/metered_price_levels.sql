-- Each metered trip's fare in percent of the list price, to a tenth.
SELECT pickup_date, vendorid,
    floor(fare_amount / (3 + 2.5 * trip_distance + 0.5 * trip_duration_minutes) * 1000 + 0.5) / 10 AS level
FROM trip_features
WHERE ratecodeid = 1 AND trip_duration_minutes > 0 AND trip_duration_minutes < 180
