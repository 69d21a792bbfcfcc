SELECT * FROM training_data
