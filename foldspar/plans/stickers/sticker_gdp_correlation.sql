WITH gdp AS (
    SELECT country, name[5:]::INT AS sale_year, gdp
    FROM (UNPIVOT countries ON COLUMNS('gdp_.*') INTO NAME name VALUE gdp)
), yearly AS (
    SELECT country, year(sale_date)::INT AS sale_year, sum(num_sold) / count(DISTINCT sale_date) AS daily_units
    FROM sticker_days WHERE src = 'train' AND num_sold IS NOT NULL GROUP BY 1, 2
)
SELECT country, sale_year, daily_units, daily_units / nullif(avg(daily_units) OVER w, 0) AS relative_units,
    gdp / nullif(avg(gdp) OVER w, 0) AS relative_gdp, nullif(corr(daily_units, gdp) OVER w, 'NaN') AS country_r
FROM yearly LEFT JOIN gdp USING (country, sale_year) WINDOW w AS (PARTITION BY country)
