-- Monthly trips and revenue of vendors missing from the vendor seed.
SELECT file_month AS year_month, VendorID AS vendor_id, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM valid_trips v
WHERE NOT EXISTS (SELECT 1 FROM vendor_seed s WHERE s.vendor_id = v.VendorID)
GROUP BY 1, 2
