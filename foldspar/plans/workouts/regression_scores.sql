WITH used AS (
    SELECT model_name, run_no, fold, calories, prediction, ln(1 + calories) AS y, y - prediction AS r
    FROM (SELECT DISTINCT * FROM stored_predictions WHERE task = 'workouts') JOIN workouts ON id = row_id
    WHERE fold + prediction IS NOT NULL AND calories > 0
), folds AS (
    SELECT model_name, run_no, fold, count(*) AS n, sqrt(avg(r * r)) AS rmse,
        if(min(y) < max(y), 1 - avg(r * r) / var_pop(y), NULL) AS r2,
        avg(abs(greatest(1, exp(prediction) - 1) - calories) / calories) AS mape,
        sqrt(avg(r * r) FILTER (r BETWEEN q[1] - 1e-14 AND q[2] + 1e-14)) AS trimmed_rmse
    FROM (SELECT *, quantile_cont(r, [0.01, 0.99]) OVER (PARTITION BY model_name, run_no, fold) AS q FROM used)
    GROUP BY model_name, run_no, fold
)
SELECT *, avg(rmse) OVER w AS run_mean, stddev_pop(rmse) OVER w AS run_std
FROM folds WINDOW w AS (PARTITION BY model_name, run_no)
