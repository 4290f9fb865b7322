SELECT store, product, coalesce(COLUMNS('day$') / nullif(total, 0), if(total = 0, NULL, 0))
FROM (
    PIVOT (
        SELECT store, product, lower(dayname(sale_date)) AS name, num_sold,
            sum(num_sold) OVER (PARTITION BY store, product) AS total
        FROM sticker_days WHERE src = 'train' AND num_sold IS NOT NULL)
    ON name IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')
    USING sum(num_sold) GROUP BY store, product, total)
