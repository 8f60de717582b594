-- Monthly trips and revenue with percentage change against the previous month.
WITH g AS (
    SELECT file_month AS year_month, count(*) AS trips,
           CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue
    FROM valid_trips GROUP BY 1
), l AS (
    SELECT *, lag(trips) OVER (ORDER BY year_month) AS pt, lag(revenue) OVER (ORDER BY year_month) AS pr FROM g
)
SELECT year_month, trips, revenue,
       CASE WHEN pt <> 0 THEN 100.0 * (trips - pt) / pt END AS trips_change_pct,
       CASE WHEN pr <> 0 THEN 100.0 * (CAST(revenue AS DOUBLE) - CAST(pr AS DOUBLE)) / CAST(pr AS DOUBLE) END AS revenue_change_pct
FROM l
