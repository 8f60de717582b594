-- Rows and revenue per month from bronze through silver to the fact.
WITH b AS (SELECT file_month AS year_month, count(*) AS bronze_rows,
               coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS bronze_revenue
        FROM yellow_trips GROUP BY 1),
s AS (SELECT file_month AS year_month, count(*) AS silver_rows,
             CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS silver_revenue
      FROM valid_trips GROUP BY 1)
SELECT b.year_month, b.bronze_rows, coalesce(s.silver_rows, 0) AS silver_rows,
       coalesce(s.silver_rows, 0) AS fact_rows, b.bronze_revenue,
       coalesce(s.silver_revenue, 0) AS silver_revenue
FROM b LEFT JOIN s USING (year_month)
