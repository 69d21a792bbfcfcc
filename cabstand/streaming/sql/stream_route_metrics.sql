SELECT * FROM location_pair_metrics
