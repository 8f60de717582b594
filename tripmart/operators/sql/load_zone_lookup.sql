-- The zone lookup after a full replace.
SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup
