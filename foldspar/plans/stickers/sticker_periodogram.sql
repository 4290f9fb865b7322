WITH used AS (
    SELECT * FROM (
        SELECT *, sum(num_sold) OVER (PARTITION BY sale_date) AS total
        FROM sticker_days WHERE src = 'train' AND num_sold IS NOT NULL)
    WHERE total <> 0
), series AS (
    SELECT dimension, member, t, sum(num_sold / total) AS x
    FROM (SELECT *, dense_rank() OVER (ORDER BY sale_date) - 1 AS t FROM used)
        UNPIVOT (member FOR dimension IN (country, store, product))
    GROUP BY ALL
), frequencies AS (
    SELECT n, unnest(range(1, (n + 1) // 2))::INT AS k FROM (SELECT count(DISTINCT sale_date) AS n FROM used)
), spectrum AS (
    SELECT dimension, member, k, n / k AS period,
        sqrt(sum(x * cos(2 * pi() * (k * t % n) / n)) ** 2 + sum(x * sin(2 * pi() * (k * t % n) / n)) ** 2) AS magnitude
    FROM series, frequencies GROUP BY dimension, member, k, n
)
SELECT dimension, member,
    row_number() OVER (PARTITION BY dimension, member ORDER BY magnitude DESC, k)::INT AS peak_rank,
    k, period, magnitude
FROM spectrum QUALIFY peak_rank <= 3
