-- Zone ids used by valid trips that the zone lookup lacks, per role.
WITH r AS (
    SELECT 'pickup' AS role, PULocationID AS location_id FROM valid_trips
    UNION ALL SELECT 'dropoff', DOLocationID FROM valid_trips
)
SELECT role, location_id, count(*) AS trips
FROM r
WHERE location_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = r.location_id)
GROUP BY 1, 2
