WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'transplants' AND model_name IN ('boost', 'forest', 'net')
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), ranked AS (
    SELECT row_id, model_name, (rank() OVER w + count(*) OVER w) / 2 AS r
    FROM (SELECT * FROM latest QUALIFY count(prediction) OVER (PARTITION BY row_id) = 3)
    WINDOW w AS (PARTITION BY model_name ORDER BY prediction)
)
SELECT row_id, max(r) FILTER (model_name = 'boost') AS boost_rank, max(r) FILTER (model_name = 'forest') AS forest_rank,
    max(r) FILTER (model_name = 'net') AS net_rank, 0.4 * boost_rank + 0.3 * forest_rank + 0.3 * net_rank AS blend
FROM ranked GROUP BY row_id
