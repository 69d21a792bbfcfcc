SELECT * FROM filter_split_side ORDER BY trip_id LIMIT 1000
