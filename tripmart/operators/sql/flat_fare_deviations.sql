-- Per month: flat-rate trips, their most common fare, and the trips and revenue that differ from it.
WITH f AS (
    SELECT file_month AS year_month, fare_amount, count(*) AS n,
           sum(CAST(total_amount AS DECIMAL(18,2))) AS rev
    FROM valid_trips WHERE RatecodeID = 2 GROUP BY 1, 2
), u AS (
    SELECT year_month, fare_amount AS usual_fare FROM (
        SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY n DESC, fare_amount) AS r FROM f)
    WHERE r = 1
)
SELECT f.year_month, u.usual_fare, CAST(sum(n) AS BIGINT) AS flat_trips,
       CAST(coalesce(sum(n) FILTER (WHERE fare_amount <> usual_fare), 0) AS BIGINT) AS deviating_trips,
       coalesce(sum(n) FILTER (WHERE fare_amount <> usual_fare), 0) / sum(n) AS deviating_share,
       CAST(coalesce(sum(rev) FILTER (WHERE fare_amount <> usual_fare), 0) AS DECIMAL(18,2)) AS deviating_revenue
FROM f JOIN u USING (year_month)
GROUP BY 1, 2
