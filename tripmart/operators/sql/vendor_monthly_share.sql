-- Each vendor's monthly trips, share of the month and revenue.
WITH g AS (
    SELECT file_month AS year_month, VendorID AS vendor_id, count(*) AS trips,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM valid_trips GROUP BY 1, 2
)
SELECT year_month, vendor_id, trips, trips / sum(trips) OVER (PARTITION BY year_month) AS trip_share, revenue
FROM g
