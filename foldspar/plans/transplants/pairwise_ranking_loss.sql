WITH latest AS (
    SELECT DISTINCT * FROM stored_predictions WHERE task = 'transplants'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY model_name)
), used AS (
    SELECT * FROM latest JOIN transplants ON id = row_id WHERE prediction + efs + efs_time IS NOT NULL
), per_row AS (
    SELECT a.model_name, a.id, a.efs, count(b.id) AS pairs,
        coalesce(avg(greatest(0, 1 - (a.prediction - b.prediction))) FILTER (b.id IS NOT NULL), 0) AS loss
    FROM used a LEFT JOIN used b ON a.model_name = b.model_name AND a.efs = 1 AND b.efs_time > a.efs_time
    GROUP BY 1, 2, 3
)
SELECT model_name, sum(efs)::BIGINT AS events, sum(pairs)::BIGINT AS pairs, avg(loss) FILTER (efs = 1) AS loss
FROM per_row GROUP BY model_name
