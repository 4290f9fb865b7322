WITH marked AS (
    SELECT *, count(*) OVER w AS group_size, calories = min(calories) OVER w AS kept
    FROM workouts WHERE src = 'train' AND calories IS NOT NULL
    WINDOW w AS (PARTITION BY sex, age, height, weight, duration, heart_rate, body_temp)
)
SELECT id, calories, group_size,
    group_size - count(*) OVER (PARTITION BY sex, age, height, weight, duration, heart_rate, body_temp) AS dropped
FROM marked WHERE kept
