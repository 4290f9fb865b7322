WITH used AS (
    SELECT * FROM transplants WHERE src = 'train' AND efs IS NOT NULL AND efs_time IS NOT NULL
), times AS (
    SELECT efs_time, sum(efs) AS d, (sum(count(*)) OVER (ORDER BY efs_time DESC))::BIGINT AS at_risk
        FROM used GROUP BY 1
), curve AS (
    SELECT efs_time, at_risk, product(1 - d / at_risk) OVER w AS survival, -sum(d / at_risk) OVER w AS neg_hazard
    FROM times WINDOW w AS (ORDER BY efs_time)
)
SELECT id, at_risk, survival, neg_hazard FROM used JOIN curve USING (efs_time)
