SELECT * EXCLUDE (split_hash, is_training) FROM ordinary_trips
