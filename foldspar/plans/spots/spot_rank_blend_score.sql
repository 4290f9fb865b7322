WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'tissue_spots'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), cells AS (
    SELECT id, slide_id, unnest(abundances) AS a, unnest(n.scores) AS n, unnest(r.scores) AS r
    FROM tissue_spots JOIN latest n ON n.row_id = id AND n.model_name = 'net'
        JOIN latest r ON r.row_id = id AND r.model_name = 'ridge'
    WHERE abundances IS NOT NULL AND n.scores IS NOT NULL AND r.scores IS NOT NULL
), ranked AS (
    SELECT id, slide_id, rank() OVER wa + count(*) OVER wa AS truth, rank() OVER wn + count(*) OVER wn AS net,
        rank() OVER wr + count(*) OVER wr AS ridge
    FROM cells
    WINDOW wa AS (PARTITION BY id ORDER BY a), wn AS (PARTITION BY id ORDER BY n), wr AS (PARTITION BY id ORDER BY r)
), spots AS (
    SELECT predictor, slide_id, if(min(v) < max(v) AND min(truth) < max(truth), corr(v, truth), NULL) AS rho
    FROM (SELECT *, rank() OVER w + count(*) OVER w AS blend
        FROM ranked WINDOW w AS (PARTITION BY id ORDER BY net + ridge))
        UNPIVOT (v FOR predictor IN (net, ridge, blend))
    GROUP BY predictor, slide_id, id
)
SELECT predictor, slide_id, count(rho) AS n, avg(rho) AS mean_rho,
    sum(sum(rho)) OVER w / sum(count(rho)) OVER w AS overall_rho
FROM spots GROUP BY predictor, slide_id WINDOW w AS (PARTITION BY predictor)
