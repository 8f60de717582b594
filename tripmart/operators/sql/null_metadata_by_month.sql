-- Missing values per month and raw column, and how many are payment-code-0 rows.
WITH u AS (
    SELECT file_month, payment_type = 0 AS p0,
           unnest(['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee']) AS column_name,
           unnest([VendorID IS NULL, tpep_pickup_datetime IS NULL, tpep_dropoff_datetime IS NULL, passenger_count IS NULL, trip_distance IS NULL, RatecodeID IS NULL, store_and_fwd_flag IS NULL, PULocationID IS NULL, DOLocationID IS NULL, payment_type IS NULL, fare_amount IS NULL, extra IS NULL, mta_tax IS NULL, tip_amount IS NULL, tolls_amount IS NULL, improvement_surcharge IS NULL, total_amount IS NULL, congestion_surcharge IS NULL, airport_fee IS NULL]) AS is_null
    FROM yellow_trips
)
SELECT file_month, column_name, count(*) AS rows, count(*) FILTER (WHERE is_null) AS null_rows,
       count(*) FILTER (WHERE is_null AND p0) AS null_rows_payment_0
FROM u GROUP BY 1, 2
