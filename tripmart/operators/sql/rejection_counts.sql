-- Rows each cleaning rule removes per month; NULL fails a rule.
WITH f AS (
    SELECT file_month AS year_month,
           NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false) AS f1,
           NOT coalesce(strftime(tpep_pickup_datetime, '%Y-%m') = file_month, false) AS f2,
           NOT coalesce(fare_amount > 0, false) AS f3,
           NOT coalesce(trip_distance > 0 AND trip_distance < 100, false) AS f4
    FROM yellow_trips
)
SELECT year_month, count(*) AS bronze_rows,
       count(*) FILTER (WHERE f1) AS fail_time_order, count(*) FILTER (WHERE f2) AS fail_in_month,
       count(*) FILTER (WHERE f3) AS fail_fare, count(*) FILTER (WHERE f4) AS fail_distance,
       count(*) FILTER (WHERE f1 OR f2 OR f3 OR f4) AS rejected_rows,
       count(*) FILTER (WHERE NOT (f1 OR f2 OR f3 OR f4)) AS kept_rows
FROM f GROUP BY 1
