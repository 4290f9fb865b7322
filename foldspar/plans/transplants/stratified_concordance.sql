WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'transplants'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), used AS (
    SELECT * FROM latest JOIN transplants ON id = row_id
    WHERE race_group IS NOT NULL AND prediction + efs + efs_time IS NOT NULL
), counts AS (
    SELECT a.model_name, a.race_group, count(b.id) AS pairs,
        count(*) FILTER (a.prediction > b.prediction) AS concordant,
        count(*) FILTER (a.prediction = b.prediction) AS tied,
        (concordant + tied / 2) / nullif(pairs, 0) AS c_index
    FROM used a LEFT JOIN used b
        ON a.model_name = b.model_name AND a.race_group = b.race_group AND a.efs = 1 AND b.efs_time > a.efs_time
    GROUP BY 1, 2
)
SELECT *, avg(c_index) OVER w - stddev_pop(c_index) OVER w AS model_score
FROM counts WINDOW w AS (PARTITION BY model_name)
