-- Monthly payment-method mix as counts and shares.
WITH g AS (SELECT file_month AS year_month, payment_type, count(*) AS trips FROM valid_trips GROUP BY 1, 2)
SELECT g.year_month, g.payment_type, s.payment_type_name, g.trips,
       g.trips / sum(g.trips) OVER (PARTITION BY g.year_month) AS trip_share
FROM g LEFT JOIN payment_seed s ON s.payment_type = g.payment_type
