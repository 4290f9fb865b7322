WITH dated AS (
    SELECT *, isodow(sale_date) AS wd, strftime(sale_date, '%m-%d') AS md, year(sale_date) % 2 AS parity,
        cos(pi() * (sale_date - DATE '2010-01-01') / 365.25) AS a,
        sin(pi() * (sale_date - DATE '2010-01-01') / 365.25) AS b
    FROM sticker_days
), used AS (
    SELECT *, sum(num_sold) OVER (PARTITION BY sale_date) AS t FROM dated WHERE src = 'train' AND num_sold IS NOT NULL
), daily AS (
    SELECT sale_date, wd, md, a, b, max(t) AS t FROM used GROUP BY ALL
), by_year AS (
    SELECT *, t - avg(t) OVER (PARTITION BY year(sale_date)) AS r FROM daily
), by_weekday AS (
    SELECT *, avg(r) OVER (PARTITION BY wd) AS wd_effect FROM by_year
), effects AS (
    SELECT *, avg(r - wd_effect) OVER (PARTITION BY md) AS md_effect, r - wd_effect - md_effect AS y FROM by_weekday
), wave AS (
    SELECT avg(a) AS ma, avg(b) AS mb, avg(y) AS my, var_pop(a) AS aa, var_pop(b) AS bb,
        covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb
    FROM effects
), shares AS (
    SELECT country, store, product, md, parity, avg(num_sold / nullif(t, 0)) AS share FROM used GROUP BY ALL
), level AS (
    SELECT avg(mean) AS level FROM (SELECT avg(t) AS mean FROM daily GROUP BY year(sale_date))
)
SELECT id,
    level + coalesce(wd_effect, 0) + coalesce(md_effect, 0)
        + my + ((ay * bb - yb * ab) * (a - ma) + (yb * aa - ay * ab) * (b - mb)) / (aa * bb - ab * ab) AS day_total,
    share, share * day_total AS forecast
FROM dated LEFT JOIN shares USING (country, store, product, md, parity)
    LEFT JOIN (SELECT wd, max(wd_effect) AS wd_effect FROM effects GROUP BY wd) USING (wd)
    LEFT JOIN (SELECT md, max(md_effect) AS md_effect FROM effects GROUP BY md) USING (md), wave, level
WHERE src = 'test'
