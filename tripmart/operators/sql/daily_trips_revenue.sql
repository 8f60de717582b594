-- Daily trips, revenue, mean fare and mean distance by pickup date.
SELECT CAST(tpep_pickup_datetime AS DATE) AS trip_date, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       avg(fare_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM valid_trips GROUP BY 1
