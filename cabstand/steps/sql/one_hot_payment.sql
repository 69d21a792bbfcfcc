SELECT trip_id, payment_type, payment_credit, payment_cash, payment_other
FROM encode_features JOIN (SELECT DISTINCT * FROM training_data) USING (trip_id)
