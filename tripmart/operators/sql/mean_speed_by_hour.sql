-- Mean speed of moving trips per pickup hour.
WITH d AS (SELECT *, date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS dur FROM valid_trips)
SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, count(*) AS trips,
       avg(trip_distance / (dur / 60.0)) AS avg_mph
FROM d WHERE dur > 0 GROUP BY 1
