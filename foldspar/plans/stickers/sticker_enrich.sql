WITH gdp AS (
    SELECT country, name[5:]::INT AS sale_year, gdp
        FROM (UNPIVOT countries ON COLUMNS('gdp_.*') INTO NAME name VALUE gdp)
), holidays AS (
    SELECT country, h.holiday_date AS sale_date, min(h.holiday_name) AS name
    FROM (SELECT country, unnest(holidays) AS h FROM countries) GROUP BY ALL
), joined AS (
    SELECT id, src, sale_date, sale_year, gdp, coalesce(name, 'None') AS holiday,
        2 * pi() * dayofyear(sale_date) / dayofyear(make_date(sale_year, 12, 31)) AS a,
        make_date(sale_year // 2 * 2, 1, 1) AS block,
        2 * pi() * (sale_date - block + 1) / (make_date(year(block) + 2, 1, 1) - block) AS b
    FROM (SELECT *, year(sale_date)::INT AS sale_year FROM sticker_days)
        LEFT JOIN gdp USING (country, sale_year) LEFT JOIN holidays USING (country, sale_date)
)
SELECT id, sale_year, isodow(sale_date)::INT AS weekday, (sale_date - DATE '2010-01-01')::INT AS days,
    strftime(sale_date, '%m-%d') AS month_day, gdp,
    if(sum((src = 'train')::INT) OVER (PARTITION BY holiday) < 120, 'etc', holiday) AS holiday,
    round(cos(a), 10) AS c1, round(sin(a), 10) AS s1, round(cos(b), 10) AS c2, round(sin(b), 10) AS s2,
    round(cos(2 * a), 10) AS c3, round(sin(2 * a), 10) AS s3, round(cos(4 * a), 10) AS c4, round(sin(4 * a), 10) AS s4
FROM joined
