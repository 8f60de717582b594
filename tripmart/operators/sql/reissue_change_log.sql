-- Trips that the re-delivery withdraws, adds or changes: EXCEPT ALL leaves the old records without a pair.
WITH was AS (
    SELECT * FROM yellow_trips WHERE file_month IN (SELECT file_month FROM yellow_trips_reissue)
), becomes AS (
    SELECT * FROM (SELECT * FROM yellow_trips LIMIT 0) UNION ALL BY NAME SELECT * FROM yellow_trips_reissue
), row_counts AS (
    SELECT *, 1 AS o, 0 AS n, 0 AS u FROM was
    UNION ALL SELECT *, 0, 1, 0 FROM becomes
    UNION ALL SELECT *, 0, 0, 1 FROM was
    UNION ALL SELECT *, 0, 0, -1 FROM (SELECT * FROM was EXCEPT ALL SELECT * FROM becomes)
)
SELECT file_month AS year_month, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, CAST(sum(o) AS BIGINT) AS old_rows,
       CAST(sum(n) AS BIGINT) AS new_rows, CAST(sum(u) AS BIGINT) AS unchanged_rows,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18,2)) * (n - o)), 0) AS DECIMAL(18,2)) AS total_change
FROM row_counts
GROUP BY ALL
HAVING sum(o) <> sum(u) OR sum(n) <> sum(u)
