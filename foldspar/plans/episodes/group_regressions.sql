WITH sums AS (
    SELECT podcast_name, count(*) AS n, avg(a) AS ma, avg(b) AS mb, avg(y) AS my,
        var_pop(a) AS aa, var_pop(b) AS bb, if(min(y) < max(y), var_pop(y), NULL) AS yy,
        covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb,
        count(*) >= 5 AND min(a) < max(a) AND min(b) < max(b) AND corr(a, b) ** 2 <= 0.999999 AS solvable
    FROM (SELECT *, length_minutes AS a, host_popularity AS b, listening_minutes AS y FROM episodes)
    WHERE src = 'train' AND podcast_name IS NOT NULL AND a + b + y IS NOT NULL GROUP BY podcast_name
), solved AS (
    SELECT *, if(solvable, (ay * bb - yb * ab) / (aa * bb - ab * ab), NULL) AS length_coef,
        if(solvable, (yb * aa - ay * ab) / (aa * bb - ab * ab), NULL) AS host_coef
    FROM sums
)
SELECT podcast_name, n, my - length_coef * ma - host_coef * mb AS intercept, length_coef, host_coef,
    (length_coef * ay + host_coef * yb) / yy AS r2
FROM solved
