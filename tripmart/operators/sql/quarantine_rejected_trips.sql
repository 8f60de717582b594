-- Records that are not valid trips, with the rules they fail; NULL fails a rule.
SELECT file_month AS year_month, * EXCLUDE (file_month),
       list_filter([
           CASE WHEN (trip_distance > 0 AND trip_distance < 100) IS NOT TRUE THEN 'distance_range' END,
           CASE WHEN (strftime(tpep_pickup_datetime, '%Y-%m') = file_month) IS NOT TRUE THEN 'in_month' END,
           CASE WHEN (fare_amount > 0) IS NOT TRUE THEN 'positive_fare' END,
           CASE WHEN (tpep_dropoff_datetime > tpep_pickup_datetime) IS NOT TRUE THEN 'time_order' END
       ], lambda rule: rule IS NOT NULL) AS reasons
FROM yellow_trips
WHERE len(reasons) > 0
