SELECT pickup_date, pulocationid, dolocationid, route_trip_count FROM location_pair_metrics
