SELECT pickup_zone, demand_mean, demand_std FROM zone_demand_statistics
