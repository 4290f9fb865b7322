SELECT brand, count(*) AS n, count(*) / sum(count(*)) OVER () AS share, quantile_cont(y, 0.25) AS q25,
    quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q75
FROM (SELECT *, try_cast(price AS INT) AS y FROM car_listings WHERE regexp_full_match(price, '[0-9]+'))
WHERE src = 'train' AND brand IS NOT NULL AND y IS NOT NULL
GROUP BY brand QUALIFY rank() OVER (ORDER BY count(*) DESC) <= 10
