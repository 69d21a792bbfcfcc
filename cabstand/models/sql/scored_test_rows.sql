SELECT * FROM scored_trips WHERE trip_id IN (SELECT trip_id FROM ordinary_trips WHERE NOT is_training)
