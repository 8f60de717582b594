-- Card trips per pickup hour and their mean tip percentage (mean of per-trip ratios).
SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, count(*) AS trips,
       avg(100 * tip_amount / fare_amount) AS avg_tip_pct
FROM valid_trips WHERE payment_type = 1
GROUP BY 1
