-- Every hour of the delivered months is listed per vendor, and hours without a record are put together.
WITH period AS (
    SELECT CAST(min(file_month) || '-01' AS TIMESTAMP) AS a,
           CAST(max(file_month) || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH AS b
    FROM yellow_trips
), seen AS (
    SELECT DISTINCT VendorID AS vendor_id, date_trunc('hour', tpep_pickup_datetime) AS hour
    FROM yellow_trips
    WHERE VendorID IS NOT NULL AND strftime(tpep_pickup_datetime, '%Y-%m') = file_month
), empty AS (
    SELECT vendor_id, hour,
           hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY vendor_id ORDER BY hour) AS island
    FROM (SELECT DISTINCT vendor_id FROM seen),
         (SELECT unnest(generate_series(a, b - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM period)
    WHERE (vendor_id, hour) NOT IN (SELECT (vendor_id, hour) FROM seen)
)
SELECT vendor_id, min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, count(*) AS hours
FROM empty GROUP BY vendor_id, island
