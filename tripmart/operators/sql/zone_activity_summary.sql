-- Pickups and dropoffs for every listed zone and every id trips use.
WITH ids AS (
    SELECT LocationID AS id FROM zone_lookup WHERE LocationID IS NOT NULL
    UNION SELECT PULocationID FROM valid_trips WHERE PULocationID IS NOT NULL
    UNION SELECT DOLocationID FROM valid_trips WHERE DOLocationID IS NOT NULL
)
SELECT ids.id AS location_id,
       (SELECT min(Zone) FROM zone_lookup z WHERE z.LocationID = ids.id) AS zone,
       EXISTS (SELECT 1 FROM zone_lookup z WHERE z.LocationID = ids.id) AS in_lookup,
       (SELECT count(*) FROM valid_trips v WHERE v.PULocationID = ids.id) AS pickups,
       (SELECT count(*) FROM valid_trips v WHERE v.DOLocationID = ids.id) AS dropoffs
FROM ids
