WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'survey_answers'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), counts AS (
    SELECT DISTINCT model_name, prediction AS threshold,
        count(*) FILTER (depression = 1) OVER called AS tp, count(*) FILTER (depression = 0) OVER called AS fp,
        count(*) FILTER (depression = 1) OVER model - tp AS fn, count(*) FILTER (depression = 0) OVER model - fp AS tn
    FROM latest JOIN survey_answers ON id = row_id WHERE prediction + depression IS NOT NULL
    WINDOW model AS (PARTITION BY model_name), called AS (PARTITION BY model_name ORDER BY prediction DESC)
), rates AS (
    SELECT *, tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_alarms, tp / (tp + fp) AS "precision",
        coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
        tp - lag(tp, 1, 0) OVER (PARTITION BY model_name ORDER BY threshold DESC) AS gained
    FROM counts
)
SELECT * EXCLUDE (gained),
    sum(gained * "precision") OVER (PARTITION BY model_name) / nullif(tp + fn, 0) AS average_precision,
    row_number() OVER (PARTITION BY model_name ORDER BY round(mcc, 12) DESC, threshold DESC) = 1 AS is_best
FROM rates
