-- The valid trips that the fare model's data set holds, with all their columns and their side.
SELECT t.*, split_hash, split_hash % 100 < 80 AS is_training
FROM trip_features t
JOIN split_hashes s ON t.pickup_date = s.pickup_date AND t.pulocationid IS NOT DISTINCT FROM s.pulocationid
WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180
    AND total_amount > 0 AND total_amount < 500
