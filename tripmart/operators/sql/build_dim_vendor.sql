-- Vendors seen in valid trips, named from the seed or Unknown.
WITH v AS (SELECT DISTINCT VendorID AS vendor_id FROM valid_trips)
SELECT v.vendor_id, coalesce(s.vendor_name, 'Unknown') AS vendor_name
FROM v LEFT JOIN vendor_seed s ON s.vendor_id = v.vendor_id
