-- The five gate checks of every loaded month, one row per month and check.
WITH s AS (
    SELECT file_month AS year_month, count(*) AS rows,
           avg(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS mean_fare,
           median(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS median_fare,
           quantile_disc(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END, 0.5) AS q_distance,
           count(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END) AS n_distance,
           count(*) FILTER (WHERE trip_distance BETWEEN 0 AND 100 AND NOT isnan(trip_distance)) AS in_range,
           count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS null_fares
    FROM yellow_trips GROUP BY 1
)
SELECT year_month, 'mean_between' AS check_name, 'fare_amount' AS column_name, mean_fare AS observed,
       rows AS element_count, CAST(NULL AS BIGINT) AS unexpected_count, coalesce(mean_fare BETWEEN 15 AND 22, false) AS success FROM s
UNION ALL
SELECT year_month, 'median_between', 'fare_amount', median_fare, rows, NULL, coalesce(median_fare BETWEEN 10 AND 16, false) FROM s
UNION ALL
SELECT year_month, 'quantiles_between', 'trip_distance', q_distance, rows, NULL, coalesce(q_distance BETWEEN 1 AND 3, false) FROM s
UNION ALL
SELECT year_month, 'values_between', 'trip_distance', in_range / nullif(n_distance, 0), rows, n_distance - in_range,
       coalesce(in_range / nullif(n_distance, 0) >= 0.95, false) FROM s
UNION ALL
SELECT year_month, 'values_not_null', 'fare_amount', CAST(null_fares AS DOUBLE), rows, null_fares, null_fares = 0 FROM s
