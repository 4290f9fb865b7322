WITH daily AS (
    SELECT sale_date, sum(num_sold) AS total, coalesce(list_sum(list_sort(list(num_sold))[7:]), 0) AS trimmed_total
    FROM sticker_days WHERE src = 'train' AND num_sold IS NOT NULL GROUP BY sale_date
), by_year AS (
    SELECT
       
            * EXCLUDE q, total - avg(least(greatest(total, q[1]), q[2])) OVER (PARTITION BY year(sale_date)) AS year_adjusted
    FROM (SELECT *, quantile_cont(total, [0.025, 0.975]) OVER (PARTITION BY year(sale_date)) AS q FROM daily)
), by_weekday AS (
    SELECT * EXCLUDE q,
        year_adjusted - avg(least(greatest(year_adjusted, q[1]), q[2])) OVER (PARTITION BY isodow(sale_date))
            AS weekday_adjusted
    FROM (SELECT *, quantile_cont(year_adjusted, [0.025, 0.975]) OVER (PARTITION BY isodow(sale_date)) AS q
        FROM by_year)
)
SELECT *, weekday_adjusted - avg(weekday_adjusted) OVER (PARTITION BY month(sale_date), day(sale_date)) AS remainder
FROM by_weekday
