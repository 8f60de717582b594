-- Histogram of trip durations in five-minute buckets, 120 and above together.
WITH d AS (
    SELECT CAST(least(5 * floor(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) / 5), 120) AS BIGINT) AS b FROM valid_trips
)
SELECT b AS bucket_start_minutes, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share
FROM d GROUP BY 1
