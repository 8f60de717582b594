-- Trips, revenue and mean tip per payment method.
SELECT v.payment_type, s.payment_type_name, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue, avg(tip_amount) AS avg_tip
FROM valid_trips v LEFT JOIN payment_seed s ON s.payment_type = v.payment_type
GROUP BY 1, 2
