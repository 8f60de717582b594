-- The busiest pickup hour of each zone id (smallest hour on ties).
WITH g AS (
    SELECT PULocationID AS pickup_location_id, CAST(hour(tpep_pickup_datetime) AS BIGINT) AS h, count(*) AS c
    FROM valid_trips GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY pickup_location_id ORDER BY c DESC, h) AS rn,
           sum(c) OVER (PARTITION BY pickup_location_id) AS total_trips
    FROM g
)
SELECT pickup_location_id, h AS peak_hour, c AS peak_trips, CAST(total_trips AS BIGINT) AS total_trips
FROM r WHERE rn = 1
