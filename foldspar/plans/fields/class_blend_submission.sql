WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'field_samples'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), means AS (
    SELECT row_id AS id, class, count(*) AS models, round(avg(score), 9) AS p
    FROM (
        SELECT row_id, unnest(scores) AS score,
            unnest(['11-22-11', '16-16-8', '24-6', 'Bexamin', 'Dovrite', 'Kezphos', 'Ulmgrow']) AS class
        FROM latest WHERE scores IS NOT NULL)
    GROUP BY ALL
), ranked AS (
    SELECT id, max(models) AS models, max(p) AS p, list(class ORDER BY p DESC, class) AS top FROM means GROUP BY id
)
SELECT id, coalesce(models, 0)::INT AS models, top[1] AS best_class, p AS best_probability,
    top[1] || ' ' || top[2] || ' ' || top[3] AS top3
FROM field_samples LEFT JOIN ranked USING (id) WHERE src = 'test'
