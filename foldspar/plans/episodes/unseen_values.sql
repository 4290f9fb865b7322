WITH counts AS (
    SELECT column_name, value,
        count(*) FILTER (src = 'train') AS train_n, count(*) FILTER (src = 'test') AS test_n
    FROM episodes UNPIVOT (
        value FOR column_name IN (podcast_name, episode_title, genre, publication_day, publication_time, sentiment))
    WHERE src IN ('train', 'test') GROUP BY ALL
)
SELECT *, CASE WHEN train_n = 0 THEN 'test_only' WHEN test_n = 0 THEN 'train_only' ELSE 'both' END AS side,
    sum(if(train_n = 0, test_n, 0)) OVER w / nullif(sum(test_n) OVER w, 0) AS unseen_share
FROM counts WINDOW w AS (PARTITION BY column_name)
