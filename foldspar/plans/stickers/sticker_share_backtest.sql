WITH shares AS (
    SELECT *, strftime(sale_date, '%m-%d') AS md, year(sale_date) % 2 AS parity,
        num_sold / sum(num_sold) OVER (PARTITION BY sale_date) AS share
    FROM sticker_days WHERE src = 'train' AND num_sold > 0
), history AS (
    SELECT country, store, product, md, parity, avg(share) AS estimate
    FROM shares WHERE sale_date < DATE '2014-01-01' GROUP BY ALL
), scored AS (
    SELECT country, product, estimate, if(estimate IS NULL, NULL, share) AS actual
    FROM shares LEFT JOIN history USING (country, store, product, md, parity) WHERE sale_date >= DATE '2014-01-01'
)
SELECT country, product, count(estimate) AS n, count(*) - count(estimate) AS unmatched,
    avg(abs(estimate - actual) / actual) AS mape,
    if(min(actual) < max(actual), 1 - avg((estimate - actual) ** 2) / var_pop(actual), NULL) AS r2
FROM scored GROUP BY country, product
