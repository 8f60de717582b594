-- Trips, share and mean fare by recorded passenger count.
SELECT passenger_count, count(*) AS trips, count(*) / sum(count(*)) OVER () AS trip_share,
       avg(fare_amount) AS avg_fare
FROM valid_trips GROUP BY 1
