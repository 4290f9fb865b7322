-- Cross-fitted means by podcast and by episode, smoothed by each key's variance within over its variance between.
WITH keyed AS (
    SELECT id, src, listening_minutes AS y, if(src = 'train', id % 5, -1) AS fold,
           unnest(['by_podcast', 'by_episode']) AS name,
           unnest([to_json([podcast_name]), to_json([podcast_name, episode_title])])::VARCHAR AS key
    FROM episodes
    WHERE src = 'test' OR (src = 'train' AND listening_minutes IS NOT NULL)
), keys AS (
    SELECT left_out AS fold, name, key, count(*) AS n, avg(y) AS mean, count(*) * var_pop(y) AS scatter
    FROM keyed JOIN range(-1, 5) AS folds(left_out) ON src = 'train' AND fold != left_out
    GROUP BY left_out, name, key
), moments AS (
    SELECT fold, name,
           sum(n * mean) / sum(n) AS overall,
           sum(scatter) / nullif(sum(n - 1), 0) AS within_keys,
           (sum(n * mean * mean) - sum(n) * overall * overall - (count(*) - 1) * within_keys)
               / nullif(sum(n) - sum(n * n) / sum(n), 0) AS between_keys
    FROM keys
    GROUP BY fold, name
), encoded AS (
    SELECT id, fold, name,
           if(between_keys > 0, n / (n + within_keys / between_keys), 0) AS trust,
           overall + coalesce(trust * (mean - overall), 0) AS value
    FROM keyed LEFT JOIN keys USING (fold, name, key) LEFT JOIN moments USING (fold, name)
)
SELECT id, nullif(fold, -1)::INTEGER AS fold,
       max(value) FILTER (name = 'by_podcast') AS by_podcast,
       max(value) FILTER (name = 'by_episode') AS by_episode
FROM encoded
GROUP BY id, fold
