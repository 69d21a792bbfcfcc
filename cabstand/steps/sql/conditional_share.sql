SELECT pickup_date,
    count(*) FILTER (is_airport_pickup) AS airport_pickup_count,
    count(*) FILTER (payment_type = 1) AS credit_card_count,
    count(*) FILTER (payment_type = 2) AS cash_count,
    airport_pickup_count / count(*) * 100 AS airport_pickup_pct,
    credit_card_count / count(*) * 100 AS credit_card_pct,
    cash_count / count(*) * 100 AS cash_pct
FROM trip_features
GROUP BY 1
