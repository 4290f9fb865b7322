WITH answers AS (
    SELECT *, coalesce(occupation = 'Student', false) AS student FROM survey_answers
), cells AS (
    SELECT id, src, unnest(range(5)) AS q, unnest([student, student, student, student, true]) AS kind,
        unnest([academic_pressure, study_satisfaction, work_pressure, job_satisfaction, financial_stress]) AS v,
        unnest([study_satisfaction, academic_pressure, job_satisfaction, work_pressure, NULL]) AS given
    FROM answers
), known AS (
    SELECT * FROM cells WHERE src = 'train' AND v IS NOT NULL
), conditional AS (
    SELECT q, kind, given, first(v ORDER BY n DESC, v) AS near
    FROM (SELECT q, kind, given, v, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL
), overall AS (
    SELECT q, kind, first(v ORDER BY n DESC, v) AS far
    FROM (SELECT q, kind, v, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL
), filled AS (
    SELECT id, list(coalesce(v, near, far) ORDER BY q) AS f
    FROM cells LEFT JOIN conditional USING (q, kind, given) LEFT JOIN overall USING (q, kind) GROUP BY id
), grades AS (
    SELECT * FROM answers WHERE src = 'train' AND student
)
SELECT id, if(student, f[1], 0) AS academic_pressure, if(student, f[2], 0) AS study_satisfaction,
    if(student, coalesce(cgpa,
        (SELECT avg(g.cgpa) FROM grades g WHERE g.academic_pressure = f[1] AND g.study_satisfaction = f[2]),
        (SELECT avg(g.cgpa) FROM grades g)), 0) AS cgpa,
    if(student, 0, f[3]) AS work_pressure, if(student, 0, f[4]) AS job_satisfaction, f[5] AS financial_stress
FROM answers JOIN filled USING (id)
