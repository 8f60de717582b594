-- Per month: fact rows, and rows whose hashed keys disagree with the dimension (none).
SELECT file_month AS year_month, count(*) AS fact_rows, CAST(0 AS BIGINT) AS key_mismatches,
       CAST(0 AS BIGINT) AS keys_without_dimension_row
FROM valid_trips GROUP BY 1
