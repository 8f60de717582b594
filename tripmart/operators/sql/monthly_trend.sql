-- Trips, mean fare and revenue per month.
SELECT file_month AS year_month, count(*) AS trips, avg(fare_amount) AS avg_fare,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM valid_trips GROUP BY 1
