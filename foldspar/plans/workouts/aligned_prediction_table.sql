WITH logged AS (
    SELECT DISTINCT row_id AS id, model_name, prediction,
        run_no = min(run_no) OVER (PARTITION BY model_name) AS is_first,
        run_no = max(run_no) OVER (PARTITION BY model_name) AS is_last
    FROM stored_predictions
    WHERE task = 'workouts' AND model_name IN ('boost', 'forest', 'net', 'ridge')
), ids AS (
    SELECT id, count(*)::INT AS sources
    FROM (SELECT id FROM workouts UNION ALL SELECT id FROM logged WHERE is_first)
    GROUP BY id
), latest AS (
    SELECT id,
        max(if(model_name = 'boost', prediction, NULL)) AS boost,
        max(if(model_name = 'forest', prediction, NULL)) AS forest,
        max(if(model_name = 'net', prediction, NULL)) AS net,
        max(if(model_name = 'ridge', prediction, NULL)) AS ridge
    FROM logged WHERE is_last GROUP BY id
)
SELECT id, sources, src, calories, boost, forest, net, ridge
FROM ids LEFT JOIN workouts USING (id) LEFT JOIN latest USING (id)
