WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'workouts'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), residuals AS (
    SELECT id, sex, floor(age / 10)::BIGINT::VARCHAR AS age, floor(duration / 5)::BIGINT::VARCHAR AS duration,
        avg(ln(1 + calories) - prediction) AS r
    FROM latest JOIN workouts ON id = row_id WHERE src = 'train' AND calories > 0 AND prediction IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT grouped_by, group_value, count(*) AS n, avg(r) AS mean_residual, avg(r * r) AS mean_squared,
    row_number() OVER (PARTITION BY grouped_by ORDER BY avg(r * r) DESC, group_value)::INT AS error_rank
FROM residuals UNPIVOT (group_value FOR grouped_by IN (sex, age, duration)) GROUP BY grouped_by, group_value
