WITH RECURSIVE folds AS (
    SELECT model_name, run_no, count(*) AS n, sqrt(avg((prediction - ln(1 + calories)) ** 2)) AS rmse
    FROM (SELECT DISTINCT * FROM stored_predictions WHERE task = 'workouts') JOIN workouts ON id = row_id
    WHERE fold + prediction IS NOT NULL AND calories > 0 GROUP BY model_name, run_no, fold
), runs AS (
    SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY run_no) AS turn,
        {run_no: run_no, folds: count(*)::INT, score: avg(rmse), n: sum(n)::BIGINT} AS run
    FROM folds GROUP BY model_name, run_no
), kept AS (
    SELECT * FROM runs WHERE turn = 1
    UNION ALL
    SELECT r.model_name, r.turn, if(r.run.folds = k.run.folds AND r.run.score > k.run.score, k.run, r.run)
    FROM kept k JOIN runs r ON r.model_name = k.model_name AND r.turn = k.turn + 1
)
SELECT model_name, unnest(arg_max(run, turn)) FROM kept GROUP BY model_name
