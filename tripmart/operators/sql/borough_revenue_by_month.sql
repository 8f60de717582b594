-- Monthly trips and revenue by pickup borough.
SELECT v.file_month AS year_month, z.Borough AS pickup_borough, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM valid_trips v LEFT JOIN zone_lookup z ON z.LocationID = v.PULocationID
GROUP BY 1, 2
