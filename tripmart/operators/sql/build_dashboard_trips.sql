-- Every valid trip with names in place of codes; each name comes from a scalar lookup.
WITH zones AS (
    SELECT LocationID, min(Borough) AS borough, min(Zone) AS zone FROM zone_lookup GROUP BY 1
)
SELECT md5(concat_ws('-',
         coalesce(CAST(VendorID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
         coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_key,
       file_month AS year_month, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       isodow(tpep_pickup_datetime) >= 6 AS is_weekend,
       coalesce((SELECT vendor_name FROM vendor_seed WHERE vendor_id = VendorID), 'Unknown') AS vendor_name,
       (SELECT payment_type_name FROM payment_seed p WHERE p.payment_type = t.payment_type) AS payment_type_name,
       (SELECT borough FROM zones WHERE LocationID = PULocationID) AS pickup_borough,
       (SELECT zone FROM zones WHERE LocationID = PULocationID) AS pickup_zone,
       (SELECT borough FROM zones WHERE LocationID = DOLocationID) AS dropoff_borough,
       (SELECT zone FROM zones WHERE LocationID = DOLocationID) AS dropoff_zone,
       passenger_count, trip_distance,
       date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_duration_minutes,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, fare_amount, tip_amount, total_amount
FROM valid_trips t
