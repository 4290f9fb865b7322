WITH counts AS (
    SELECT column_name, count(*) - count(v) AS nulls, count(v) AS non_nulls,
        count(DISTINCT v) + (count(*) > count(v))::INT AS n_distinct,
        min(try_cast(v AS DOUBLE)) AS low, max(try_cast(v AS DOUBLE)) AS high
    FROM (SELECT COLUMNS(*)::VARCHAR FROM episodes) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
), types AS (
    SELECT column_name, if(column_type = 'VARCHAR', 'string', lower(column_type)) AS data_type FROM (DESCRIBE episodes)
)
SELECT column_name, nulls, non_nulls, n_distinct, if(data_type = 'string', NULL, low) AS min_value,
    if(data_type = 'string', NULL, high) AS max_value, data_type,
    CASE WHEN data_type = 'string' OR non_nulls = 0 THEN data_type
         WHEN data_type = 'double' THEN if(greatest(-low, high) <= 3.4028234663852886e38, 'float', 'double')
         WHEN low >= -128 AND high <= 127 THEN 'tinyint'
         WHEN low >= -32768 AND high <= 32767 THEN 'smallint'
         WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int'
         ELSE 'bigint' END AS narrowest_type
FROM counts JOIN types USING (column_name)
