-- Months loaded on a first run into empty bronze, with their rows.
SELECT file_month AS year_month, count(*) AS rows_loaded FROM yellow_trips GROUP BY 1
