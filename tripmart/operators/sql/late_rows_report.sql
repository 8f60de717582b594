-- Records whose pickup month differs from their file's month or is NULL.
WITH r AS (SELECT file_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, tpep_pickup_datetime AS t FROM yellow_trips)
SELECT file_month, pickup_month, count(*) AS rows, min(t) AS min_pickup, max(t) AS max_pickup
FROM r WHERE pickup_month IS NULL OR pickup_month <> file_month
GROUP BY 1, 2
