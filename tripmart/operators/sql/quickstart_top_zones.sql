-- Demo: load the earliest month, gate it, build and test the star schema from it, then rank
-- its pickup zones; no rows when the gate or any error-level check fails.
WITH stg_trips AS (
    SELECT VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
           PULocationID AS pickup_location_id, DOLocationID AS dropoff_location_id, payment_type, fare_amount
    FROM valid_trips
    WHERE file_month = (SELECT min(file_month) FROM yellow_trips)
), dim_datetime AS (
    SELECT md5(CAST(t AS VARCHAR)) AS datetime_key FROM (
        SELECT pickup_datetime AS t FROM stg_trips UNION SELECT dropoff_datetime FROM stg_trips)
), dim_location AS (
    SELECT LocationID AS location_id FROM zone_lookup
), dim_vendor AS (
    SELECT DISTINCT vendor_id FROM stg_trips
), dim_payment AS (
    SELECT payment_type FROM payment_seed
), fact_trips AS (
    SELECT md5(concat_ws('-', coalesce(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(pickup_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(dropoff_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_key, vendor_id, payment_type, pickup_location_id, dropoff_location_id,
           md5(CAST(pickup_datetime AS VARCHAR)) AS pickup_datetime_key,
           md5(CAST(dropoff_datetime AS VARCHAR)) AS dropoff_datetime_key
    FROM stg_trips
), checks AS (
    SELECT 'stg_trips' AS table_name, 'pickup_datetime' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE pickup_datetime IS NULL) AS failures FROM stg_trips
    UNION ALL
    SELECT 'stg_trips' AS table_name, 'dropoff_datetime' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE dropoff_datetime IS NULL) AS failures FROM stg_trips
    UNION ALL
    SELECT 'stg_trips' AS table_name, 'pickup_location_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE pickup_location_id IS NULL) AS failures FROM stg_trips
    UNION ALL
    SELECT 'stg_trips' AS table_name, 'dropoff_location_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE dropoff_location_id IS NULL) AS failures FROM stg_trips
    UNION ALL
    SELECT 'stg_trips' AS table_name, 'fare_amount' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE fare_amount IS NULL) AS failures FROM stg_trips
    UNION ALL
    SELECT 'dim_datetime', 'datetime_key', 'unique', 'error', (SELECT count(*) FROM (SELECT datetime_key FROM dim_datetime WHERE datetime_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'dim_datetime' AS table_name, 'datetime_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE datetime_key IS NULL) AS failures FROM dim_datetime
    UNION ALL
    SELECT 'dim_location', 'location_id', 'unique', 'error', (SELECT count(*) FROM (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'dim_location' AS table_name, 'location_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE location_id IS NULL) AS failures FROM dim_location
    UNION ALL
    SELECT 'dim_vendor', 'vendor_id', 'unique', 'error', (SELECT count(*) FROM (SELECT vendor_id FROM dim_vendor WHERE vendor_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'dim_vendor' AS table_name, 'vendor_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE vendor_id IS NULL) AS failures FROM dim_vendor
    UNION ALL
    SELECT 'dim_payment', 'payment_type', 'unique', 'error', (SELECT count(*) FROM (SELECT payment_type FROM dim_payment WHERE payment_type IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'dim_payment' AS table_name, 'payment_type' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE payment_type IS NULL) AS failures FROM dim_payment
    UNION ALL
    SELECT 'dim_payment', 'payment_type', 'accepted_values', 'error', (SELECT count(DISTINCT payment_type) FROM dim_payment WHERE payment_type NOT IN (0, 1, 2, 3, 4, 5, 6))
    UNION ALL
    SELECT 'fact_trips', 'trip_key', 'unique', 'warn', (SELECT count(*) FROM (SELECT trip_key FROM fact_trips WHERE trip_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'fact_trips' AS table_name, 'trip_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE trip_key IS NULL) AS failures FROM fact_trips
    UNION ALL
    SELECT 'fact_trips' AS table_name, 'vendor_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE vendor_id IS NULL) AS failures FROM fact_trips
    UNION ALL
    SELECT 'fact_trips', 'vendor_id', 'relationships', 'error', (SELECT count(*) FROM fact_trips f WHERE f.vendor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_vendor p WHERE p.vendor_id = f.vendor_id))
    UNION ALL
    SELECT 'fact_trips' AS table_name, 'payment_type' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE payment_type IS NULL) AS failures FROM fact_trips
    UNION ALL
    SELECT 'fact_trips', 'payment_type', 'relationships', 'error', (SELECT count(*) FROM fact_trips f WHERE f.payment_type IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_payment p WHERE p.payment_type = f.payment_type))
    UNION ALL
    SELECT 'fact_trips' AS table_name, 'pickup_location_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE pickup_location_id IS NULL) AS failures FROM fact_trips
    UNION ALL
    SELECT 'fact_trips', 'pickup_location_id', 'relationships', 'error', (SELECT count(*) FROM fact_trips f WHERE f.pickup_location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_location p WHERE p.location_id = f.pickup_location_id))
    UNION ALL
    SELECT 'fact_trips' AS table_name, 'dropoff_location_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE dropoff_location_id IS NULL) AS failures FROM fact_trips
    UNION ALL
    SELECT 'fact_trips', 'dropoff_location_id', 'relationships', 'error', (SELECT count(*) FROM fact_trips f WHERE f.dropoff_location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_location p WHERE p.location_id = f.dropoff_location_id))
    UNION ALL
    SELECT 'fact_trips' AS table_name, 'pickup_datetime_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE pickup_datetime_key IS NULL) AS failures FROM fact_trips
    UNION ALL
    SELECT 'fact_trips', 'pickup_datetime_key', 'relationships', 'error', (SELECT count(*) FROM fact_trips f WHERE f.pickup_datetime_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_datetime p WHERE p.datetime_key = f.pickup_datetime_key))
    UNION ALL
    SELECT 'fact_trips' AS table_name, 'dropoff_datetime_key' AS column_name, 'not_null' AS check_name, 'error' AS severity, count(*) FILTER (WHERE dropoff_datetime_key IS NULL) AS failures FROM fact_trips
    UNION ALL
    SELECT 'fact_trips', 'dropoff_datetime_key', 'relationships', 'error', (SELECT count(*) FROM fact_trips f WHERE f.dropoff_datetime_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_datetime p WHERE p.datetime_key = f.dropoff_datetime_key))
), s AS (
    SELECT file_month AS year_month, count(*) AS rows,
           avg(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS mean_fare,
           median(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS median_fare,
           quantile_disc(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END, 0.5) AS q_distance,
           count(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS n_distance,
           count(*) FILTER (WHERE trip_distance BETWEEN 0 AND 100 AND NOT isnan(trip_distance)) AS in_range,
           count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS null_fares
    FROM yellow_trips WHERE file_month = (SELECT min(file_month) FROM yellow_trips) GROUP BY 1
), gate AS (
SELECT year_month, 'mean_between' AS check_name, 'fare_amount' AS column_name, mean_fare AS observed,
       rows AS element_count, CAST(NULL AS BIGINT) AS unexpected_count, coalesce(mean_fare BETWEEN 15 AND 22, false) AS success FROM s
UNION ALL
SELECT year_month, 'median_between', 'fare_amount', median_fare, rows, NULL, coalesce(median_fare BETWEEN 10 AND 16, false) FROM s
UNION ALL
SELECT year_month, 'quantiles_between', 'trip_distance', q_distance, rows, NULL, coalesce(q_distance BETWEEN 1 AND 3, false) FROM s
UNION ALL
SELECT year_month, 'values_between', 'trip_distance', in_range / nullif(n_distance, 0), rows, n_distance - in_range,
       coalesce(in_range / nullif(n_distance, 0) >= 0.95, false) FROM s
UNION ALL
SELECT year_month, 'values_not_null', 'fare_amount', CAST(null_fares AS DOUBLE), rows, null_fares, null_fares = 0 FROM s
), ok AS (
    SELECT (SELECT bool_and(success) FROM gate)
       AND (SELECT count(*) FROM checks WHERE failures > 0 AND severity = 'error') = 0 AS go
), named AS (
    SELECT z.Borough AS borough, z.Zone AS zone, count(*) AS trips
    FROM stg_trips f JOIN zone_lookup z ON z.LocationID = f.pickup_location_id
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, borough ASC NULLS FIRST, zone ASC NULLS FIRST) AS BIGINT) AS rank,
       borough, zone, trips
FROM named WHERE (SELECT go FROM ok)
ORDER BY trips DESC, borough ASC NULLS FIRST, zone ASC NULLS FIRST
LIMIT 3
