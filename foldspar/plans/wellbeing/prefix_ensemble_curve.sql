WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'survey_answers'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), models AS (
    SELECT DISTINCT model_name FROM latest
), used AS (
    SELECT id, model_name, fold, prediction AS p, depression AS y
    FROM latest JOIN survey_answers ON id = row_id WHERE prediction + fold + depression IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = (SELECT count(*) FROM models)
), folds AS (
    SELECT model_name, (sum(r * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS r FROM used
          WINDOW w AS (PARTITION BY model_name, fold ORDER BY p))
    GROUP BY model_name, fold
), ordered AS (
    SELECT model_name, row_number() OVER (ORDER BY avg(auc) DESC NULLS LAST, model_name)::INT AS ensemble_size,
        avg(auc) AS mean_fold_auc
    FROM models LEFT JOIN folds USING (model_name) GROUP BY model_name
), blends AS (
    SELECT model_name, y, round(avg(p) OVER (PARTITION BY id ORDER BY ensemble_size), 9) AS p
    FROM used JOIN ordered USING (model_name)
), curve AS (
    SELECT model_name, (sum(r * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS ensemble_auc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS r
        FROM blends WINDOW w AS (PARTITION BY model_name ORDER BY p))
    GROUP BY model_name
)
SELECT * FROM ordered LEFT JOIN curve USING (model_name)
