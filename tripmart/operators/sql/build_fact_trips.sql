-- One fact row per valid trip with hashed keys.
SELECT md5(concat_ws('-',
         coalesce(CAST(VendorID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_key,
       file_month AS year_month, VendorID AS vendor_id,
       md5(CAST(tpep_pickup_datetime AS VARCHAR)) AS pickup_datetime_key,
       md5(CAST(tpep_dropoff_datetime AS VARCHAR)) AS dropoff_datetime_key,
       PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type,
       passenger_count, trip_distance,
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
       congestion_surcharge, airport_fee
FROM valid_trips
