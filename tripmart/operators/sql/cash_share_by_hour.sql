-- Card and cash trips per pickup hour and the cash share.
SELECT CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour, count(*) AS trips,
       count(*) FILTER (WHERE payment_type = 1) AS card_trips,
       count(*) FILTER (WHERE payment_type = 2) AS cash_trips,
       count(*) FILTER (WHERE payment_type = 2) / count(*) AS cash_share
FROM valid_trips GROUP BY 1
