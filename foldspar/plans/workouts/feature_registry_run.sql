WITH features AS (
    SELECT height, weight, duration, heart_rate, weight / nullif((height / 100) ** 2, 0) AS bmi,
        duration * heart_rate AS strain, strain / nullif(bmi, 0) AS effort
    FROM workouts
)
SELECT feature, if(feature IN ('bmi', 'strain', 'effort'), 'built', 'original') AS status,
    CASE feature WHEN 'effort' THEN 2 WHEN 'bmi' THEN 1 WHEN 'strain' THEN 1 ELSE 0 END AS depth,
    count(*) - count(v) AS nulls, count(v) AS non_nulls, min(v) AS min_value, max(v) AS max_value
FROM features UNPIVOT INCLUDE NULLS (v FOR feature IN (height, weight, duration, heart_rate, bmi, strain, effort))
GROUP BY feature
UNION ALL BY NAME
SELECT unnest(['pace', 'pace_log']) AS feature, 'unresolved' AS status
