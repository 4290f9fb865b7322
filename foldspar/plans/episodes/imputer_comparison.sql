WITH known AS (
    SELECT podcast_name, host_popularity, length_minutes AS x, if(id % 5 = 0, NULL, length_minutes) AS shown
    FROM episodes WHERE src = 'train' AND length_minutes IS NOT NULL
), modes AS (
    SELECT host_popularity, first(shown ORDER BY n DESC, shown) AS host_mode
    FROM (SELECT host_popularity, shown, count(*) AS n FROM known WHERE shown IS NOT NULL GROUP BY ALL)
    GROUP BY host_popularity HAVING sum(n) >= 100 AND 10 * max(n) >= 3 * sum(n)
), estimates AS (
    SELECT x, avg(shown) OVER () AS mean, median(shown) OVER () AS median, host_mode,
        coalesce(if(podcast_name IS NULL, NULL, avg(shown) OVER (PARTITION BY podcast_name)), mean) AS podcast_mean
    FROM known LEFT JOIN modes USING (host_popularity) QUALIFY shown IS NULL
)
SELECT imputer, count(*) AS hidden, count(v) AS filled, sqrt(avg((x - v) ** 2)) AS rmse
FROM estimates UNPIVOT INCLUDE NULLS (v FOR imputer IN (mean, median, podcast_mean, host_mode)) GROUP BY imputer
