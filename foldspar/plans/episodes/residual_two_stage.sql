WITH used AS (
    SELECT id, (id % 5)::INT AS fold, [podcast_name, episode_title] AS k, listening_minutes AS y,
        (least(greatest(length_minutes, 5), 120) - 5) / 115 AS a, sqrt(a) AS b
    FROM episodes WHERE src = 'train' AND length_minutes + listening_minutes IS NOT NULL
), fits AS (
    SELECT held AS fold, avg(a) AS ma, avg(b) AS mb, avg(y) AS my, var_pop(a) AS aa, var_pop(b) AS bb,
        covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb
    FROM used, range(5) folds(held) WHERE used.fold <> held GROUP BY held
), based AS (
    SELECT id, fold, k, y,
        my + ((ay * bb - yb * ab) * (a - ma) + (yb * aa - ay * ab) * (b - mb)) / (aa * bb - ab * ab) AS base
    FROM used JOIN fits USING (fold)
), others AS (
    SELECT held AS fold, k, y - base AS r FROM based, range(5) folds(held) WHERE based.fold <> held
)
SELECT id, fold, base, (coalesce(s, 0) + 35 * g) / (coalesce(n, 0) + 35) AS correction, base + correction AS prediction
FROM based LEFT JOIN (SELECT fold, k, sum(r) AS s, count(*) AS n FROM others GROUP BY ALL) USING (fold, k)
    JOIN (SELECT fold, avg(r) AS g FROM others GROUP BY ALL) USING (fold)
