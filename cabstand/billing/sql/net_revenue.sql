WITH records AS (
    SELECT pickup_date, is_valid, coalesce(total_amount, 0) AS amount,
        CASE WHEN row_number() OVER (ride ORDER BY is_valid DESC, trip_id DESC) > 1 THEN 'duplicate'
             WHEN bool_or(fare_amount < 0) OVER ride THEN 'reversed'
             ELSE 'net' END AS fate
    FROM derived_trips
    WINDOW ride AS (
        PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
    )
)
SELECT pickup_date,
    count(*) AS reported_trips,
    count(*) FILTER (fate = 'duplicate') AS duplicate_trips,
    count(*) FILTER (fate = 'reversed') AS reversed_trips,
    count(*) FILTER (fate = 'net') AS net_trips,
    sum(if(isfinite(amount), amount, 0)) AS reported_revenue,
    sum(if(isfinite(amount) AND fate = 'duplicate', amount, 0)) AS duplicate_revenue,
    sum(if(isfinite(amount) AND fate = 'reversed', amount, 0)) AS reversed_revenue,
    sum(if(isfinite(amount) AND fate = 'net', amount, 0)) AS net_revenue
FROM records
WHERE is_valid
GROUP BY 1
