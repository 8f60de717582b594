-- Monthly trips whose duration is zero minutes, and their share.
SELECT file_month AS year_month, count(*) AS trips,
       count(*) FILTER (WHERE date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) = 0) AS zero_minute_trips,
       count(*) FILTER (WHERE date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) = 0) / count(*) AS zero_minute_share
FROM valid_trips GROUP BY 1
