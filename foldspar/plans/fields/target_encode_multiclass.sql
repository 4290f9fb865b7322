WITH used AS (
    SELECT id, if(src = 'train', id % 5, -1) AS f, [soil_type, crop_type] AS k, class, (fertilizer = class)::INT AS hit
    FROM field_samples,
        (SELECT DISTINCT fertilizer AS class FROM field_samples WHERE src = 'train' AND fertilizer IS NOT NULL)
    WHERE src = 'test' OR src = 'train' AND fertilizer IS NOT NULL
), fitting AS (
    SELECT held AS f, k, class, hit FROM used, range(-1, 5) folds(held) WHERE used.f NOT IN (held, -1)
), rates AS (
    SELECT *, n * overall * (1 - overall) / nullif(n * overall * (1 - overall) + p * (1 - p), 0) AS w
    FROM used
        LEFT JOIN (SELECT f, k, class, count(*) AS n, avg(hit) AS p FROM fitting GROUP BY ALL) USING (f, k, class)
        LEFT JOIN (SELECT f, class, avg(hit) AS overall FROM fitting GROUP BY ALL) USING (f, class)
)
SELECT id, class AS fertilizer, coalesce(w * p + (1 - w) * overall, overall) AS encoding FROM rates
