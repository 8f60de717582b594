-- Trips and mean fare by pickup weekday (Sunday 0) and hour.
SELECT CAST(dayofweek(tpep_pickup_datetime) AS BIGINT) AS day_of_week,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM valid_trips GROUP BY 1, 2
