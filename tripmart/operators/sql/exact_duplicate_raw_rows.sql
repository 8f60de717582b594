-- Exact repeated records per monthly file.
WITH g AS (SELECT *, count(*) AS n FROM yellow_trips GROUP BY ALL)
SELECT file_month, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       CAST(sum(n) AS BIGINT) - count(*) AS repeated_rows, count(*) FILTER (WHERE n > 1) AS repeated_values
FROM g GROUP BY 1
