-- The population stability index of every input, from the train rows to the test rows and to the org rows.
WITH numbers AS (
    SELECT src, column_name, value
    FROM episodes UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (length_minutes, host_popularity, guest_popularity, number_of_ads)
    )
), deciles AS (
    SELECT column_name, quantile_cont(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM numbers
    WHERE src = 'train'
    GROUP BY column_name
), cells AS (
    SELECT src, column_name,
           if(value IS NULL, NULL, coalesce(len([edge FOR edge IN edges IF round(edge, 9) < value]), 0))::VARCHAR AS bin
    FROM numbers LEFT JOIN deciles USING (column_name)
    UNION ALL
    SELECT src, column_name, bin
    FROM episodes UNPIVOT INCLUDE NULLS (
        bin FOR column_name IN (podcast_name, episode_title, genre, publication_day, publication_time, sentiment)
    )
), counts AS (
    SELECT other_src, column_name, count(*) FILTER (src = 'train') AS base, count(*) FILTER (src = other_src) AS other
    FROM cells JOIN (VALUES ('test'), ('org')) AS sides(other_src) ON src IN ('train', other_src)
    GROUP BY other_src, column_name, bin
), shares AS (
    SELECT other_src, column_name,
           base / nullif(sum(base) OVER whole, 0) AS p,
           other / nullif(sum(other) OVER whole, 0) AS q
    FROM counts
    WINDOW whole AS (PARTITION BY other_src, column_name)
)
SELECT other_src, column_name,
       count(*) AS bins,
       sum((greatest(q, 1e-6) - greatest(p, 1e-6)) * ln(greatest(q, 1e-6) / greatest(p, 1e-6))) AS psi,
       sum(if(p = 0, q, 0)) AS unseen_share
FROM shares
WHERE p + q IS NOT NULL
GROUP BY other_src, column_name
