-- Per day, the most trips under way at one moment and the first such moment.
WITH change AS (
    SELECT tpep_pickup_datetime AS t, 1 AS n FROM valid_trips
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM valid_trips
    UNION ALL SELECT unnest(generate_series(date_trunc('day', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 DAY)), 0
    FROM valid_trips
), level AS (
    SELECT DISTINCT t, sum(n) OVER (ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM change
)
SELECT CAST(t AS DATE) AS trip_date, CAST(n AS BIGINT) AS peak_trips, t AS peak_time
FROM level WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) = 1
