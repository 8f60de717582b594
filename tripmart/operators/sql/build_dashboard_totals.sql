-- Totals of valid trips with names, one query per level of detail.
WITH zones AS (
    SELECT LocationID AS PULocationID, min(Borough) AS pickup_borough, min(Zone) AS pickup_zone
    FROM zone_lookup GROUP BY 1
), t AS (
    SELECT file_month AS year_month, pickup_borough, pickup_zone,
           coalesce(vendor_name, 'Unknown') AS vendor_name, total_amount, fare_amount,
           date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS minutes
    FROM valid_trips LEFT JOIN zones USING (PULocationID) LEFT JOIN vendor_seed ON vendor_id = VendorID
)
SELECT list_filter([CASE WHEN grouping(year_month) = 0 THEN 'year_month' END,
                    CASE WHEN grouping(pickup_borough) = 0 THEN 'pickup_borough' END,
                    CASE WHEN grouping(pickup_zone) = 0 THEN 'pickup_zone' END,
                    CASE WHEN grouping(vendor_name) = 0 THEN 'vendor_name' END], lambda x: x IS NOT NULL) AS level,
       year_month, pickup_borough, pickup_zone, vendor_name, count(*) AS trips,
       CAST(coalesce(sum(CAST(total_amount AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS revenue,
       avg(fare_amount) AS mean_fare, avg(minutes) AS mean_minutes
FROM t
GROUP BY GROUPING SETS (
    (year_month, pickup_borough, pickup_zone, vendor_name), (year_month, pickup_borough, pickup_zone),
    (year_month, pickup_borough, vendor_name), (year_month, pickup_borough),
    (year_month, vendor_name), (year_month),
    (pickup_borough, pickup_zone, vendor_name), (pickup_borough, pickup_zone),
    (pickup_borough, vendor_name), (pickup_borough), (vendor_name), ())
