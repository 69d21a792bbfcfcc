WITH readings AS (
    SELECT * FROM weather_readings
    QUALIFY row_number() OVER (PARTITION BY observed_at ORDER BY reading_id DESC) = 1
), kinds AS (
    SELECT CASE WHEN precipitation_mm IS NULL OR tpep_pickup_datetime > observed_at + INTERVAL 2 HOUR
                THEN 'unknown'
                WHEN precipitation_mm <= 0 THEN 'dry'
                WHEN precipitation_mm < 2.5 THEN 'light'
                ELSE 'heavy' END AS weather,
        time_of_day, count(*) AS trip_count, avg(trip_duration_minutes) AS avg_minutes,
        avg(fare_amount) AS avg_fare, sum(trip_distance) / sum(trip_duration_minutes) * 60 AS overall_mph
    FROM trip_features ASOF LEFT JOIN readings ON tpep_pickup_datetime >= observed_at
    WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180
    GROUP BY 1, 2
)
SELECT k.*, k.overall_mph / dry.overall_mph AS speed_vs_dry
FROM kinds k LEFT JOIN kinds dry ON dry.weather = 'dry' AND dry.time_of_day = k.time_of_day
