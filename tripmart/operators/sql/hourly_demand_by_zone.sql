-- Valid pickups per zone id and hour of day.
SELECT PULocationID AS pickup_location_id, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, count(*) AS trips
FROM valid_trips GROUP BY 1, 2
