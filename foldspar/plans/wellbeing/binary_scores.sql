WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'survey_answers'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), used AS (
    SELECT model_name, prediction AS p, depression AS y, (rank() OVER w + count(*) OVER w) / 2 AS r
    FROM latest JOIN survey_answers ON id = row_id WHERE prediction + depression IS NOT NULL
    WINDOW w AS (PARTITION BY model_name ORDER BY prediction)
)
SELECT model_name, count(*) FILTER (p > 0.5 AND y = 1) AS tp, count(*) FILTER (p > 0.5 AND y = 0) AS fp,
    count(*) FILTER (p <= 0.5 AND y = 1) AS fn, count(*) FILTER (p <= 0.5 AND y = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    avg(-ln(least(greatest(if(y = 1, p, 1 - p), 1e-15), 1))) AS log_loss,
    (sum(r * y) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS auc
FROM used GROUP BY model_name
