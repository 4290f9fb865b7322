SELECT copies, count(*) AS "groups", count(*) FILTER (spread > 0) AS conflicting_groups,
    avg(spread) AS mean_target_range
FROM (
    SELECT count(*) AS copies, max(calories) - min(calories) AS spread
    FROM workouts WHERE src = 'train' AND calories IS NOT NULL
    GROUP BY sex, age, height, weight, duration, heart_rate, body_temp)
GROUP BY copies
