WITH groups AS (
    SELECT column_name, count(*) AS n, sum(depression) AS ones, greatest(ones, n - ones) AS best
    FROM survey_answers UNPIVOT INCLUDE NULLS (
        v FOR column_name IN (gender, city, occupation, profession, sleep_duration, dietary_habits, family_history))
    WHERE src = 'train' AND depression IS NOT NULL GROUP BY column_name, v
)
SELECT column_name, count(*) AS n_groups, avg(best / n) AS mean_purity, sum(best) / sum(n) AS accuracy,
    accuracy - greatest(sum(ones), sum(n - ones)) / sum(n) AS gain
FROM groups GROUP BY column_name
