-- Trip keys held by two or more valid trips, with distinct source rows.
WITH k AS (
    SELECT *, md5(concat_ws('-',
        coalesce(CAST(VendorID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_key
    FROM valid_trips
)
SELECT trip_key, count(*) AS rows, count(DISTINCT k) AS distinct_rows
FROM k GROUP BY trip_key HAVING count(*) >= 2
