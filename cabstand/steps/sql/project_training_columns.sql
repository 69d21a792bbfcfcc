SELECT * EXCLUDE (is_training) FROM training_data
