-- Three busiest pickup zones within each borough.
WITH g AS (
    SELECT z.Borough AS borough, z.Zone AS zone, count(*) AS trips
    FROM valid_trips v JOIN zone_lookup z ON z.LocationID = v.PULocationID
    GROUP BY 1, 2
), r AS (
    SELECT borough, CAST(row_number() OVER (PARTITION BY borough ORDER BY trips DESC, zone ASC NULLS FIRST) AS BIGINT) AS rank, zone, trips
    FROM g
)
SELECT borough, rank, zone, trips FROM r WHERE rank <= 3
