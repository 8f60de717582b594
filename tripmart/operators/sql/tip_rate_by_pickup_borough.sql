-- Mean card tip percentage by pickup borough.
SELECT z.Borough AS pickup_borough, count(*) AS trips, avg(100 * tip_amount / fare_amount) AS avg_tip_pct
FROM valid_trips v LEFT JOIN zone_lookup z ON z.LocationID = v.PULocationID
WHERE v.payment_type = 1 AND v.tip_amount IS NOT NULL
GROUP BY 1
