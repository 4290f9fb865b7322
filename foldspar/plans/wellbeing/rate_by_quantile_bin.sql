WITH cells AS (
    SELECT column_name, v, depression
    FROM (SELECT age::DOUBLE AS age, cgpa, work_hours::DOUBLE AS work_hours, depression, src FROM survey_answers)
        UNPIVOT (v FOR column_name IN (age, cgpa, work_hours))
    WHERE src = 'train' AND depression IS NOT NULL
), edges AS (
    SELECT column_name, list_sort(list_distinct([round(q, 9) FOR q IN qs])) AS es
    FROM (SELECT column_name, quantile_cont(v, [i / 10 FOR i IN range(11)]) AS qs FROM cells GROUP BY column_name)
), binned AS (
    SELECT column_name, depression, len([e FOR e IN es[2:-2] IF e < v])::INT AS bin,
        list_avg(es[bin + 1:bin + 2]) AS midpoint
    FROM cells JOIN edges USING (column_name)
)
SELECT column_name, bin, midpoint, count(*) AS n, avg(depression) AS rate FROM binned GROUP BY ALL
