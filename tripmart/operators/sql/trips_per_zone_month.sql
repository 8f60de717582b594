-- Monthly pickups and revenue per pickup zone id.
SELECT file_month AS year_month, PULocationID AS pickup_location_id, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM valid_trips GROUP BY 1, 2
