SELECT * EXCLUDE (is_valid) FROM derived_trips WHERE is_valid
