SELECT trip_id, tip_amount, total_amount,
    concat_ws(',', if(tip_amount >= 0 AND tip_amount < 100, NULL, 'reasonable_tip'),
              if(total_amount > 0 AND total_amount < 1000, NULL, 'reasonable_total')) AS warnings
FROM trip_features
