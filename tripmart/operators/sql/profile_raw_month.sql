-- Row count, fare and distance statistics and anomaly counts per monthly file.
SELECT file_month, count(*) AS row_count,
       min(fare_amount) AS fare_min, max(fare_amount) AS fare_max, avg(fare_amount) AS fare_mean,
       median(fare_amount) AS fare_median, stddev_samp(fare_amount) AS fare_stddev,
       min(trip_distance) AS distance_min, max(trip_distance) AS distance_max,
       avg(trip_distance) AS distance_mean, median(trip_distance) AS distance_median,
       count(*) FILTER (WHERE fare_amount <= 0) AS fare_le_zero,
       count(*) FILTER (WHERE trip_distance <= 0) AS distance_le_zero,
       count(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
       count(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS dropoff_not_after_pickup
FROM yellow_trips GROUP BY 1
