-- Trips to and from airport zones by zone and direction.
WITH r AS (
    SELECT 'pickup' AS role, PULocationID AS location_id, fare_amount, trip_distance, airport_fee FROM valid_trips
    UNION ALL
    SELECT 'dropoff', DOLocationID, fare_amount, trip_distance, airport_fee FROM valid_trips
)
SELECT role, location_id, count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance, avg(airport_fee) AS avg_airport_fee
FROM r
WHERE location_id IN (SELECT LocationID FROM zone_lookup WHERE service_zone = 'Airports')
GROUP BY 1, 2
