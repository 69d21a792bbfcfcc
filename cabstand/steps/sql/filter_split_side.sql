SELECT * FROM training_data WHERE NOT is_training
