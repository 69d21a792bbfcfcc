SELECT * FROM plausible_trips
