WITH flagged AS (
    SELECT *, bool_and(num_sold IS NOT NULL) OVER (PARTITION BY sale_date, country) AS clean_country,
        bool_and(num_sold IS NOT NULL) OVER (PARTITION BY sale_date, product) AS clean_product
    FROM sticker_days WHERE src = 'train'
), measured AS (
    SELECT *, if(clean_country, num_sold, 0) AS p, if(clean_product, num_sold, 0) AS c,
        if(clean_country AND clean_product, num_sold, 0) AS s
    FROM flagged
), shared AS (
    SELECT id, sale_date, num_sold,
        sum(p) OVER (PARTITION BY sale_date, product) / nullif(sum(p) OVER d, 0)
        * sum(c) OVER (PARTITION BY sale_date, country) / nullif(sum(c) OVER d, 0)
        * sum(s) OVER (PARTITION BY sale_date, store) / nullif(sum(s) OVER d, 0) AS share
    FROM measured WINDOW d AS (PARTITION BY sale_date)
)
SELECT id, share, sum(num_sold) OVER d / nullif(sum(share) FILTER (num_sold IS NOT NULL) OVER d, 0) AS day_total,
    coalesce(num_sold, share * day_total) AS filled
FROM shared WINDOW d AS (PARTITION BY sale_date)
