-- Every zone of the zone list, renamed.
SELECT LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_lookup
