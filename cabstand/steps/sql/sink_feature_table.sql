SELECT * FROM zone_demand_statistics
