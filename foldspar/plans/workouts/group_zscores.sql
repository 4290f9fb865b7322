SELECT id,
    if(duration IS NOT NULL AND min(y) OVER a < max(y) OVER a, (y - avg(y) OVER a) / stddev_samp(y) OVER a, NULL)
        AS z_duration,
    if(duration + age IS NOT NULL AND min(y) OVER b < max(y) OVER b, (y - avg(y) OVER b) / stddev_samp(y) OVER b, NULL)
        AS z_age,
    if(duration + age IS NOT NULL AND sex IS NOT NULL AND min(y) OVER c < max(y) OVER c,
        (y - avg(y) OVER c) / stddev_samp(y) OVER c, NULL) AS z_sex
FROM (
    SELECT *, ln(1 + calories) AS y, if(age IS NULL, NULL, least(greatest(age, 0), 65)) AS capped
    FROM workouts WHERE src = 'train' AND calories > 0)
WINDOW a AS (PARTITION BY duration), b AS (PARTITION BY duration, capped), c AS (PARTITION BY duration, capped, sex)
