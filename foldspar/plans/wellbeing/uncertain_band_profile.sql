WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'survey_answers'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), used AS (
    SELECT id, coalesce(profession, 'Unknown') AS profession, depression AS y, round(avg(prediction), 9) AS p,
        p BETWEEN 0.4 AND 0.6 AS unsure
    FROM latest JOIN survey_answers ON id = row_id WHERE prediction + depression IS NOT NULL GROUP BY 1, 2, 3
)
SELECT profession, count(*) AS n_all, count(*) FILTER (unsure) AS n_band, n_band / n_all AS band_share,
    avg(y) AS rate_all, avg(y) FILTER (unsure) AS rate_band,
    (SELECT avg((sign(a.p - b.p) + 1) / 2) FROM used a, used b WHERE a.unsure AND b.unsure AND a.y = 1 AND b.y = 0)
        AS band_auc
FROM used GROUP BY profession
