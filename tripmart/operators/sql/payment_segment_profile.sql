-- Bronze profile per month and payment code.
WITH g AS (
    SELECT file_month AS year_month, payment_type, count(*) AS trips,
           count(*) FILTER (WHERE passenger_count IS NULL OR RatecodeID IS NULL) AS null_metadata_rows,
           avg(fare_amount) AS mean_fare,
           count(*) FILTER (WHERE fare_amount <= 0) AS le0, count(fare_amount) AS nfare,
           sum(CAST(total_amount AS DECIMAL(18,2))) AS rev
    FROM yellow_trips GROUP BY 1, 2
)
SELECT year_month, payment_type, trips, null_metadata_rows, mean_fare,
       CASE WHEN nfare <> 0 THEN le0 / nfare END AS fare_le_zero_share,
       CASE WHEN sum(rev) OVER (PARTITION BY year_month) <> 0
            THEN CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY year_month) AS DOUBLE) END AS revenue_share
FROM g
