-- The ten busiest pickup-to-dropoff zone pairs, named by zone, with revenue and mean duration.
WITH g AS (
    SELECT p.Zone AS pickup_zone, d.Zone AS dropoff_zone, count(*) AS trips,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
           avg(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS avg_duration_minutes
    FROM valid_trips v
    JOIN zone_lookup p ON p.LocationID = v.PULocationID
    JOIN zone_lookup d ON d.LocationID = v.DOLocationID
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST) AS BIGINT) AS rank,
       pickup_zone, dropoff_zone, trips, revenue, avg_duration_minutes
FROM g
ORDER BY trips DESC, pickup_zone ASC NULLS FIRST, dropoff_zone ASC NULLS FIRST
LIMIT 10
