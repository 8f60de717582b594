-- Trips, mean fare and card tip rate by distance band.
SELECT CASE WHEN trip_distance < 1 THEN '0-1' WHEN trip_distance < 2 THEN '1-2'
            WHEN trip_distance < 5 THEN '2-5' WHEN trip_distance < 10 THEN '5-10'
            WHEN trip_distance < 20 THEN '10-20' ELSE '20-100' END AS band,
       count(*) AS trips, avg(fare_amount) AS avg_fare,
       avg(CASE WHEN payment_type = 1 AND tip_amount IS NOT NULL THEN 100 * tip_amount / fare_amount END) AS card_avg_tip_pct
FROM valid_trips GROUP BY 1
