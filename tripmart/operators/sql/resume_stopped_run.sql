-- The latest month's row after its stopped run was resumed: as an uninterrupted run.
WITH gate AS (
WITH s AS (
    SELECT file_month AS year_month,
           avg(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS mean_fare,
           median(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END) AS median_fare,
           quantile_disc(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END, 0.5) AS median_distance,
           count(*) FILTER (WHERE trip_distance BETWEEN 0 AND 100 AND NOT isnan(trip_distance))
             / nullif(count(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END), 0) AS distance_in_range_share,
           count(*) FILTER (WHERE fare_amount IS NULL OR isnan(fare_amount)) AS null_fares
    FROM yellow_trips GROUP BY 1
), c AS (
    SELECT *,
      coalesce(mean_fare BETWEEN 15 AND 22, false) AS c1,
      coalesce(median_fare BETWEEN 10 AND 16, false) AS c2,
      coalesce(median_distance BETWEEN 1 AND 3, false) AS c3,
      coalesce(distance_in_range_share >= 0.95, false) AS c4,
      null_fares = 0 AS c5
    FROM s
)
SELECT year_month, mean_fare, median_fare, median_distance, distance_in_range_share, null_fares,
       c1 AND c2 AND c3 AND c4 AND c5 AS passed,
       list_sort(list_filter(['mean_between', 'median_between', 'quantiles_between', 'values_between', 'values_not_null'],
                             lambda x, i: NOT [c1, c2, c3, c4, c5][i])) AS failed_checks
FROM c
), v AS (SELECT file_month AS year_month, count(*) AS n FROM valid_trips GROUP BY 1),
b AS (SELECT file_month AS year_month, count(*) AS bronze_rows FROM yellow_trips GROUP BY 1)
SELECT b.year_month, b.bronze_rows, g.passed AS gate_passed,
       CASE WHEN g.passed THEN coalesce(v.n, 0) ELSE 0 END AS fact_rows
FROM b JOIN gate g USING (year_month) LEFT JOIN v USING (year_month)
WHERE b.year_month = (SELECT max(file_month) FROM yellow_trips)
