SELECT 'bronze_taxi_trips' AS dataset, count(*) AS row_count, NULL::BIGINT AS trips_covered
FROM taxi_trips
UNION ALL SELECT 'silver_taxi_features', count(*), NULL FROM trip_features
UNION ALL SELECT 'gold_hourly_location_metrics', count(*), coalesce(sum(trip_count), 0)::BIGINT
FROM hourly_location_metrics
UNION ALL SELECT 'gold_daily_time_patterns', count(*), coalesce(sum(trip_count), 0)::BIGINT
FROM daily_time_patterns
UNION ALL SELECT 'gold_location_pair_metrics', count(*), coalesce(sum(route_trip_count), 0)::BIGINT
FROM location_pair_metrics
UNION ALL SELECT 'ml_training_data', count(*), NULL FROM training_data
UNION ALL SELECT 'ml_model_training', 1, NULL
UNION ALL SELECT 'ml_model_registry', 1, NULL
UNION ALL SELECT 'ml_predictions', count(*), NULL FROM batch_predictions
