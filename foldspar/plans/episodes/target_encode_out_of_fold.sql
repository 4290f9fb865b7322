-- Adding 0.0 turns a negative zero into zero, so that equal numbers have equal text.
WITH keyed AS (
    SELECT id, if(src = 'train', id % 5, -1) AS f, listening_minutes AS y, unnest(range(4)) AS encoder,
        unnest([[podcast_name], [(length_minutes + 0.0)::VARCHAR], [podcast_name, episode_title],
                [(host_popularity + 0.0)::VARCHAR, (guest_popularity + 0.0)::VARCHAR]]) AS k
    FROM episodes WHERE src = 'test' OR src = 'train' AND listening_minutes IS NOT NULL
), fitting AS (
    SELECT held AS f, encoder, k, y FROM keyed, range(-1, 5) folds(held) WHERE keyed.f NOT IN (held, -1)
), encoded AS (
    SELECT id, f, encoder, (coalesce(s, 0) + 35 * g) / (coalesce(n, 0) + 35) AS e
    FROM keyed
        LEFT JOIN (SELECT f, encoder, k, sum(y) AS s, count(*) AS n FROM fitting GROUP BY ALL) USING (f, encoder, k)
        LEFT JOIN (SELECT f, avg(y) AS g FROM fitting GROUP BY ALL) USING (f)
)
SELECT id, nullif(f, -1)::INT AS fold,
    max(e) FILTER (encoder = 0) AS by_podcast, max(e) FILTER (encoder = 1) AS by_length,
    max(e) FILTER (encoder = 2) AS by_episode, max(e) FILTER (encoder = 3) AS by_popularity
FROM encoded GROUP BY id, f
