WITH used AS (
    SELECT ext_col, int_col, try_cast(price AS INT) AS y,
        count(*) OVER (PARTITION BY brand, model_name, fuel_type) AS size
    FROM car_listings
    WHERE src = 'train' AND brand || model_name || fuel_type IS NOT NULL
        AND regexp_full_match(price, '[0-9]+') AND try_cast(price AS INT) IS NOT NULL
), colours AS (
    SELECT column_name, colour, count(*) AS n, avg(y) AS mean_price, count(*) > 10 AS tested, var_pop(y) AS variance
    FROM (SELECT * FROM used QUALIFY size = max(size) OVER ()) UNPIVOT (colour FOR column_name IN (ext_col, int_col))
    GROUP BY column_name, colour
), tests AS (
    SELECT column_name, sum(n * (mean_price - grand) ** 2) / nullif(count(*) - 1, 0)
        / nullif(sum(n * variance) / (sum(n) - count(*)), 0) AS f_stat
    FROM (
        SELECT *, sum(n * mean_price) OVER w / sum(n) OVER w AS grand FROM colours WHERE tested
        WINDOW w AS (PARTITION BY column_name))
    GROUP BY column_name
)
SELECT column_name, colour, n, mean_price, tested, f_stat FROM colours LEFT JOIN tests USING (column_name)
