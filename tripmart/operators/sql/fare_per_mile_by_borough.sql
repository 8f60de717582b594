-- Fare per mile (ratio of sums) and mean fare by pickup borough.
SELECT z.Borough AS pickup_borough, count(*) AS trips,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile, avg(fare_amount) AS avg_fare
FROM valid_trips v LEFT JOIN zone_lookup z ON z.LocationID = v.PULocationID
GROUP BY 1
