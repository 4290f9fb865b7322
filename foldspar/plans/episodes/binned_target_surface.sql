WITH used AS (
    SELECT length_minutes AS l, host_popularity AS h, listening_minutes AS y,
        listening_minutes - avg(listening_minutes) OVER (PARTITION BY podcast_name) AS adjusted
    FROM episodes
    WHERE src = 'train' AND length_minutes + host_popularity + listening_minutes IS NOT NULL
), edges AS (
    SELECT list_sort(list_distinct([round(q, 9) FOR q IN ql])) AS le,
        list_sort(list_distinct([round(q, 9) FOR q IN qh])) AS he
    FROM (
        SELECT quantile_cont(l, [i / 20 FOR i IN range(21)]) AS ql, quantile_cont(h, [i / 20 FOR i IN range(21)]) AS qh
        FROM used)
), binned AS (
    SELECT y, adjusted,
        len([e FOR e IN le[2:-2] IF e < l])::INT AS length_bin, len([e FOR e IN he[2:-2] IF e < h])::INT AS host_bin,
        list_avg(le[length_bin + 1:length_bin + 2]) AS length_mid, list_avg(he[host_bin + 1:host_bin + 2]) AS host_mid
    FROM used, edges
)
SELECT length_bin, host_bin, length_mid, host_mid, count(*) AS n, avg(y) AS mean_target,
    avg(adjusted) AS mean_adjusted, any_value(strip) AS length_bin_mean
FROM (SELECT *, avg(y) OVER (PARTITION BY length_bin) AS strip FROM binned) GROUP BY ALL
