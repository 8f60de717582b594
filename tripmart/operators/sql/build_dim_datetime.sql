-- One row per distinct pickup or dropoff time of valid trips, with calendar parts.
WITH t AS (SELECT tpep_pickup_datetime AS full_datetime FROM valid_trips UNION SELECT tpep_dropoff_datetime FROM valid_trips)
SELECT md5(CAST(full_datetime AS VARCHAR)) AS datetime_key, full_datetime, CAST(full_datetime AS DATE) AS trip_date,
       year(full_datetime) AS year, month(full_datetime) AS month, day(full_datetime) AS day,
       hour(full_datetime) AS hour, dayofweek(full_datetime) AS day_of_week,
       dayofweek(full_datetime) IN (0, 6) AS is_weekend
FROM t
