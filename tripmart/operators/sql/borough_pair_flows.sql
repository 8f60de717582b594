-- Origin-destination matrix between pickup and dropoff boroughs.
SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       avg(trip_distance) AS avg_distance
FROM valid_trips v
LEFT JOIN zone_lookup p ON p.LocationID = v.PULocationID
LEFT JOIN zone_lookup d ON d.LocationID = v.DOLocationID
GROUP BY 1, 2
