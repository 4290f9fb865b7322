WITH used AS (
    SELECT * FROM transplants WHERE src = 'train' AND efs IS NOT NULL AND efs_time IS NOT NULL
), horizons AS (
    SELECT unnest([25, 50, 75, 95]) AS pct, unnest(quantile_cont(efs_time, [0.25, 0.5, 0.75, 0.95])) AS horizon
    FROM used WHERE efs = 1
)
SELECT pct, id, horizon, (efs_time < round(horizon, 10))::INT AS label
FROM used, horizons WHERE horizon IS NOT NULL AND (efs = 1 OR efs_time >= round(horizon, 10))
