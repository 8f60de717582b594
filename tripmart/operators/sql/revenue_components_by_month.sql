-- Monthly exact totals of each fare component.
SELECT file_month AS year_month, count(*) AS trips,
       coalesce(CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_fare_amount,
       coalesce(CAST(sum(CAST(extra AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_extra,
       coalesce(CAST(sum(CAST(mta_tax AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_mta_tax,
       coalesce(CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_tip_amount,
       coalesce(CAST(sum(CAST(tolls_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_tolls_amount,
       coalesce(CAST(sum(CAST(improvement_surcharge AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_improvement_surcharge,
       coalesce(CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_total_amount,
       coalesce(CAST(sum(CAST(congestion_surcharge AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_congestion_surcharge,
       coalesce(CAST(sum(CAST(airport_fee AS DECIMAL(18,2))) AS DECIMAL(18,2)), 0) AS sum_airport_fee
FROM valid_trips GROUP BY 1
