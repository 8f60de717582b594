-- Trips and revenue per non-NULL vendor, named from the vendor seed or Unknown.
SELECT v.VendorID AS vendor_id, coalesce(s.vendor_name, 'Unknown') AS vendor_name, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
FROM valid_trips v LEFT JOIN vendor_seed s ON s.vendor_id = v.VendorID
WHERE v.VendorID IS NOT NULL
GROUP BY 1, 2
