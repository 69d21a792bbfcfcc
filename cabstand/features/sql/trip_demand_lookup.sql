SELECT trip_id, is_training, pulocationid, pickup_date, as_of AS feature_date, demand_mean,
    demand_last_7d_avg, if(pulocationid IS NULL, NULL, coalesce(h.trip_count, 0)) AS prev_hour_trips
FROM training_data t
ASOF LEFT JOIN demand_features_backfill f ON f.pickup_zone = t.pulocationid AND t.pickup_date > f.as_of
LEFT JOIN zone_hours h ON h.pickup_zone = t.pulocationid
    AND h.hour_start = t.pickup_date + to_hours(t.pickup_hour - 1)
