SELECT * FROM hourly_demand WHERE date >= '2024-01-01'
