-- Gate metrics per delivered month from every raw record.
SELECT file_month, count(*) AS rows, count(*) FILTER (WHERE fare_amount IS NULL) AS null_fares,
       avg(fare_amount) AS mean_fare,
       count(*) FILTER (WHERE trip_distance BETWEEN 0 AND 100) / nullif(count(trip_distance), 0) AS distance_in_range_share
FROM yellow_trips GROUP BY 1
