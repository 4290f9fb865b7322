WITH csv AS (
    SELECT * FROM csv_lines WHERE suffix(file_name, '.csv')
), lines AS (
    SELECT file_name, line_no, line_text FROM csv
    UNION ALL
    SELECT file_name, 1, (SELECT min_by(line_text, file_name) FROM csv WHERE line_no = 1 AND prefix(file_name, 'train_'))
    FROM csv GROUP BY file_name HAVING min(line_no) > 1
), files AS (
    SELECT file_name, if(contains(line_text, ';'), ';', ',') AS d FROM lines WHERE line_no = 1
), split AS (
    SELECT file_name, line_no,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || d, '("(?:[^"]|"")*"|[^"' || d || ']*)' || d, 1)] AS fields
    FROM lines JOIN files USING (file_name)
    WHERE line_text <> '' AND regexp_full_match(line_text || d, '(("([^"]|"")*"|[^"' || d || ']*)' || d || ')+')
), cells AS (
    SELECT split_part(file_name, '_', 1) AS src, trim(unnest(h.fields), E' \t') AS variable_name,
        nullif(unnest(r.fields), '') AS v
    FROM split r JOIN split h USING (file_name)
    WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) = len(h.fields)
), described AS (
    SELECT trim(fields[1]) AS variable_name, min(fields[3]) AS description
    FROM (SELECT string_split(line_text, E'\t') AS fields FROM csv_lines WHERE suffix(file_name, '.tsv') AND line_no > 1)
    WHERE len(fields) = 3
    GROUP BY ALL
)
SELECT src, variable_name, description,
    CASE WHEN count(v) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'number'
         WHEN count(v) = count_if(regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(v AS DATE) IS NOT NULL)
             THEN 'date'
         WHEN count(DISTINCT v) <= 20 THEN 'category'
         ELSE 'text' END AS kind,
    count(*) - count(v) AS nulls, count(v) AS non_nulls, count(DISTINCT v) AS n_distinct
FROM cells LEFT JOIN described USING (variable_name)
GROUP BY src, variable_name, description
