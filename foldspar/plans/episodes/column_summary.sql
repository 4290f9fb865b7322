WITH cells AS (
    SELECT src, column_name, v, v - avg(v) OVER (PARTITION BY src, column_name) AS d
    FROM episodes UNPIVOT INCLUDE NULLS (
        v FOR column_name IN (length_minutes, host_popularity, guest_popularity, number_of_ads, listening_minutes))
), described AS (
    SELECT src, column_name, count(*) - count(v) AS nulls, count(v) AS n, count(DISTINCT v) AS n_distinct,
        avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75, max(v) AS max_value,
        if(min(v) < max(v), avg(d ** 3) / avg(d * d) ** 1.5, NULL) AS g1,
        if(min(v) < max(v), avg(d ** 4) / avg(d * d) ** 2 - 3, NULL) AS g2
    FROM cells GROUP BY src, column_name
)
SELECT * EXCLUDE (g1, g2),
    g1 * sqrt(n * (n - 1)) / nullif(n - 2, 0) AS skewness,
    ((n + 1) * g2 + 6) * (n - 1) / nullif((n - 2) * (n - 3), 0) AS kurtosis,
    n * (g1 * g1 + g2 * g2 / 4) / 6 AS jarque_bera,
    if(exp(-jarque_bera / 2) < 1e-12, 0, exp(-jarque_bera / 2)) AS p_value
FROM described
