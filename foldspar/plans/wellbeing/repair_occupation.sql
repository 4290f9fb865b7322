WITH flags AS (
    SELECT id, src, occupation, name, (v IS NULL)::INT AS missing
    FROM survey_answers UNPIVOT INCLUDE NULLS (
        v FOR name IN (academic_pressure, cgpa, study_satisfaction, job_satisfaction, work_pressure))
), model AS (
    SELECT occupation AS class, name, count(*) AS n,
        (sum(missing) + 1) / (sum(sum(missing)) OVER (PARTITION BY occupation) + 5) AS p
    FROM flags WHERE src = 'train' AND occupation IN ('Student', 'Worker') GROUP BY occupation, name
), odds AS (
    SELECT id, max(score) FILTER (class = 'Student') - max(score) FILTER (class = 'Worker') AS log_odds
    FROM (SELECT id, class, ln(max(n)) + sum(missing * ln(p)) AS score
        FROM flags JOIN model USING (name) GROUP BY id, class)
    GROUP BY id
)
SELECT id, log_odds, log_odds >= 0 AS is_student,
    CASE WHEN log_odds IS NULL THEN NULL WHEN is_student THEN 'Student'
         WHEN profession IS NULL OR profession = 'Student' THEN 'Unknown' ELSE profession END AS profession_fixed
FROM survey_answers LEFT JOIN odds USING (id)
