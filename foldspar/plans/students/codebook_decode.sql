WITH entries AS (
    SELECT string_split(line_text, E'\t') AS f FROM csv_lines WHERE suffix(file_name, '.tsv') AND line_no > 1
), codebook AS (
    SELECT variable_name, code::BIGINT AS code, min(trim(label)) AS label
    FROM (
        SELECT trim(f[1]) AS variable_name,
            unnest(regexp_extract_all(f[3], '(?:^| )([0-9]+) [-–] ', 1)) AS code,
            unnest(regexp_split_to_array(f[3], '(?:^| )[0-9]+ [-–] ')[2:]) AS label
        FROM entries WHERE len(f) = 3
    ) GROUP BY 1, 2
), files AS (
    SELECT file_name, if(contains(line_text, ';'), ';', ',') AS d
    FROM csv_lines WHERE line_no = 1 AND suffix(file_name, '.csv')
), split AS (
    SELECT file_name, line_no,
        [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
         FOR f IN regexp_extract_all(line_text || d, '("(?:[^"]|"")*"|[^"' || d || ']*)' || d, 1)] AS fields
    FROM csv_lines JOIN files USING (file_name)
    WHERE regexp_full_match(line_text || d, '(("([^"]|"")*"|[^"' || d || ']*)' || d || ')+')
), used AS (
    SELECT variable_name, v::BIGINT AS code, count(*) AS n
    FROM (
        SELECT trim(unnest(h.fields), E' \t') AS variable_name, unnest(r.fields) AS v
        FROM split r JOIN split h USING (file_name)
        WHERE h.line_no = 1 AND r.line_no > 1 AND len(r.fields) = len(h.fields)
    )
    WHERE regexp_full_match(v, '[0-9]+') AND variable_name IN (SELECT variable_name FROM codebook)
    GROUP BY ALL
)
SELECT variable_name, code, label, coalesce(n, 0) AS n FROM codebook FULL JOIN used USING (variable_name, code)
