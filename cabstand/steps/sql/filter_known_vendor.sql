SELECT * FROM taxi_trips WHERE vendorid IS NOT NULL
