-- Both curated lookups as (seed, code, name).
SELECT 'vendor' AS seed, vendor_id AS code, vendor_name AS name FROM vendor_seed
UNION ALL
SELECT 'payment', payment_type, payment_type_name FROM payment_seed
