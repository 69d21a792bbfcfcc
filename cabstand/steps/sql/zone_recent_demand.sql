SELECT pickup_zone, demand_last_7d_max, demand_last_7d_avg FROM zone_demand_statistics
