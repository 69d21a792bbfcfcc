SELECT pickup_date, pulocationid, is_training, count(*) AS row_count
FROM training_data
GROUP BY 1, 2, 3
