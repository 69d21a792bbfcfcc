SELECT trip_id, is_training, predicted_total_amount
FROM scored_trips JOIN (SELECT DISTINCT trip_id, is_training FROM training_data) USING (trip_id)
