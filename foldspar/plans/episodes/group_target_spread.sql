WITH described AS (
    SELECT podcast_name, episode_title, count(*) AS n, avg(y) AS mean, stddev_samp(y) AS std,
        median(y) AS median, min(y) AS min_value, max(y) AS max_value
    FROM (SELECT *, listening_minutes AS y FROM episodes)
    WHERE src = 'train' AND podcast_name IS NOT NULL AND episode_title IS NOT NULL AND y IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT *, std / nullif(mean, 0) AS cv, avg(std) OVER (PARTITION BY podcast_name) AS podcast_mean_std,
    row_number() OVER (PARTITION BY podcast_name ORDER BY n DESC, episode_title)::INT AS size_rank
FROM described
