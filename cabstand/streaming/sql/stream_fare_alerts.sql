SELECT DISTINCT trip_id, tpep_pickup_datetime, pulocationid, zone_name AS pickup_zone_name,
    actual_total_amount, predicted_total_amount, prediction_error
FROM scored_trips LEFT JOIN taxi_zones ON locationid = pulocationid
WHERE prediction_error > 10 OR prediction_error < -10
