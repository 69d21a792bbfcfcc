SELECT pickup_date, pickup_hour, payment_type,
    count(*) AS trip_count, sum(total_amount) AS total_revenue, avg(fare_amount) AS avg_fare_amount
FROM trip_features
GROUP BY 1, 2, 3
