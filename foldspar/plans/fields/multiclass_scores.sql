WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'field_samples'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), ranked AS (
    SELECT model_name, id, actual, list(class ORDER BY score DESC, class) AS classes
    FROM (
        SELECT model_name, id, fertilizer AS actual, unnest(scores) AS score,
            unnest(['11-22-11', '16-16-8', '24-6', 'Bexamin', 'Dovrite', 'Kezphos', 'Ulmgrow']) AS class
        FROM latest JOIN field_samples ON id = row_id WHERE scores IS NOT NULL AND fertilizer IS NOT NULL)
    GROUP BY ALL
), scored AS (
    SELECT model_name, classes[1] AS predicted, actual, list_position(classes, actual) AS place,
        avg((place = 1)::INT) OVER w AS accuracy, avg(if(place <= 3, 1 / place, 0)) OVER w AS map3
    FROM ranked WINDOW w AS (PARTITION BY model_name)
)
SELECT model_name, predicted, actual, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY model_name, predicted) AS share, max(accuracy) AS accuracy,
        max(map3) AS map3
FROM scored GROUP BY model_name, predicted, actual
