-- Gate metrics of pickup months that closed; a delivery's records for months closed before it do not count.
WITH feed AS (
    SELECT *, date_trunc('month', tpep_pickup_datetime) + INTERVAL 1 MONTH AS month_end
    FROM trip_feed WHERE tpep_pickup_datetime IS NOT NULL
), clocks AS (
    SELECT received_at, max(max(tpep_pickup_datetime)) OVER (
        ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 DAY AS clock
    FROM feed GROUP BY received_at
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS rows,
       count(*) FILTER (WHERE fare_amount IS NULL) AS null_fares, avg(fare_amount) AS mean_fare,
       count(*) FILTER (WHERE trip_distance BETWEEN 0 AND 100) / nullif(count(trip_distance), 0) AS distance_in_range_share
FROM feed JOIN clocks USING (received_at)
WHERE clock IS NULL OR month_end > clock
GROUP BY pickup_month, month_end
HAVING month_end <= (SELECT max(tpep_pickup_datetime) - INTERVAL 7 DAY FROM feed)
