WITH used AS (
    SELECT * FROM field_samples WHERE src = 'train' AND crop_type IS NOT NULL AND fertilizer IS NOT NULL
), crops AS (
    SELECT crop_type AS c FROM used UNION SELECT NULL
), classes AS (
    SELECT fertilizer AS f FROM used UNION SELECT NULL
), marked AS (
    SELECT c, f, temperature, coalesce(crop_type = c, true) AS in_row, coalesce(fertilizer = f, true) AS in_column
    FROM crops, classes, used
)
SELECT CASE WHEN c IS NULL AND f IS NULL THEN 'total' WHEN f IS NULL THEN 'crop' WHEN c IS NULL THEN 'fertilizer'
            ELSE 'cell' END AS level,
    coalesce(c, 'All') AS crop_type, coalesce(f, 'All') AS fertilizer, count(*) FILTER (in_row AND in_column) AS n,
    n / count(*) FILTER (in_row) AS share_of_crop, n / count(*) FILTER (in_column) AS share_of_fertilizer,
    n / count(*) AS share_of_all, avg(temperature) FILTER (in_row AND in_column) AS mean_temperature
FROM marked GROUP BY c, f
