-- Mean fare and duration of weekend against weekday trips.
SELECT dayofweek(tpep_pickup_datetime) IN (0, 6) AS is_weekend, count(*) AS trips,
       avg(fare_amount) AS avg_fare,
       avg(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS avg_duration_minutes
FROM valid_trips GROUP BY 1
