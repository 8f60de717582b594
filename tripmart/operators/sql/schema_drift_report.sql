-- Each delivered trip table's columns against the declared raw schema (that of yellow_trips).
WITH declared AS (
    SELECT column_name AS declared_name,
           CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS declared_type
    FROM (DESCRIBE yellow_trips)
), found AS (
    SELECT source, column_name AS found_name,
           CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END AS found_type,
           pos AS found_position
    FROM (SELECT 'yellow_trips' AS source, column_name, column_type, row_number() OVER () AS pos
          FROM (DESCRIBE yellow_trips))
    UNION ALL
    SELECT source, column_name, CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double'
                WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(column_type) END, pos
    FROM (SELECT 'yellow_trips_reissue' AS source, column_name, column_type, row_number() OVER () AS pos
          FROM (DESCRIBE yellow_trips_reissue))
), sources AS (SELECT DISTINCT source FROM found)
SELECT s.source, d.declared_name, d.declared_type, f.found_name, f.found_type,
       CAST(f.found_position AS BIGINT) AS found_position,
       CASE WHEN f.found_name IS NULL THEN NULL ELSE f.found_name = d.declared_name END AS exact_name,
       CASE WHEN f.found_name IS NULL THEN NULL ELSE f.found_type = d.declared_type END AS same_type
FROM sources s CROSS JOIN declared d
LEFT JOIN found f ON f.source = s.source AND lower(f.found_name) = lower(d.declared_name)
UNION ALL
SELECT f.source, NULL, NULL, f.found_name, f.found_type, CAST(f.found_position AS BIGINT), NULL, NULL
FROM found f
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE lower(d.declared_name) = lower(f.found_name))
