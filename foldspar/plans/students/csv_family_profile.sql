WITH files AS (
    SELECT file_name, if(contains(line_text, ';'), ';', ',') AS d
    FROM csv_lines WHERE line_no = 1 AND suffix(file_name, '.csv')
), split AS (
    SELECT file_name, line_no,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || d, '("(?:[^"]|"")*"|[^"' || d || ']*)' || d, 1)] AS fields
    FROM csv_lines JOIN files USING (file_name)
    WHERE line_text <> '' AND regexp_full_match(line_text || d, '(("([^"]|"")*"|[^"' || d || ']*)' || d || ')+')
), cells AS (
    SELECT file_name, translate(trim(unnest(h.fields), E' \t'), E' \t', '__') AS column_name,
        nullif(unnest(r.fields), '') AS v
    FROM split r JOIN split h USING (file_name)
    WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) = len(h.fields)
), distincts AS (
    SELECT column_name, count(*) AS files, avg(n) AS mean_distinct
    FROM (SELECT file_name, column_name, count(*) AS n FROM (SELECT DISTINCT * FROM cells) GROUP BY ALL)
    GROUP BY ALL
), merged AS (
    SELECT column_name, count(*) - count(v) AS nulls, count(v) AS non_nulls,
        CASE WHEN count(v) = 0 THEN 'text'
             WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+')) AND count(try_cast(v AS BIGINT)) = count(v)
                 THEN 'integer'
             WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'float'
             ELSE 'text' END AS kind,
        min(try_cast(v AS DOUBLE)) AS low, max(try_cast(v AS DOUBLE)) AS high
    FROM cells GROUP BY column_name
)
SELECT column_name, files, nulls, non_nulls, mean_distinct, kind,
    if(kind = 'text', NULL, low) AS min_value, if(kind = 'text', NULL, high) AS max_value,
    CASE WHEN kind = 'text' THEN 'string'
         WHEN kind = 'float' OR nulls > 0 THEN if(greatest(-low, high) <= 3.4028234663852886e38, 'float', 'double')
         WHEN low >= -128 AND high <= 127 THEN 'tinyint'
         WHEN low >= -32768 AND high <= 32767 THEN 'smallint'
         WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int'
         ELSE 'bigint' END AS chosen_type
FROM merged JOIN distincts USING (column_name)
