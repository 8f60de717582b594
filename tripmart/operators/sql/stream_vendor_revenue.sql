-- Valid trips and revenue per vendor.
SELECT VendorID AS vendor_id, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM valid_trips GROUP BY 1
