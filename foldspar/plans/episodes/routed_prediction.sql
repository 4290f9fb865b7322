WITH labelled AS (
    SELECT podcast_name, length_minutes,
        least(greatest(listening_minutes, quantile_cont(listening_minutes, 0.018) OVER ()), 150) AS y
    FROM episodes WHERE src = 'train' AND listening_minutes IS NOT NULL
), lengths AS (
    SELECT length_minutes, sum(y) AS s, count(*) AS n FROM labelled
    WHERE length_minutes > 5 AND length_minutes < 120 GROUP BY 1
), podcasts AS (
    SELECT podcast_name, sum(y) AS s, count(*) AS n FROM labelled GROUP BY 1
)
SELECT id, if(l.n IS NULL, 'fallback', 'seen') AS route,
    (coalesce(l.s, p.s, 0) + 35 * (SELECT avg(y) FROM labelled)) / (coalesce(l.n, p.n, 0) + 35) AS prediction
FROM episodes e LEFT JOIN lengths l USING (length_minutes)
    LEFT JOIN podcasts p ON e.podcast_name IS NOT DISTINCT FROM p.podcast_name
WHERE src = 'test'
