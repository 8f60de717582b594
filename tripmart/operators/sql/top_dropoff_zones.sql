-- Busiest dropoff zones by valid trips, named by borough and zone (k = 10).
WITH g AS (
    SELECT z.Borough AS borough, z.Zone AS zone, count(*) AS trips
    FROM valid_trips v JOIN zone_lookup z ON z.LocationID = v.DOLocationID
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, borough ASC NULLS FIRST, zone ASC NULLS FIRST) AS BIGINT) AS rank,
       borough, zone, trips
FROM g
ORDER BY trips DESC, borough ASC NULLS FIRST, zone ASC NULLS FIRST
LIMIT 10
