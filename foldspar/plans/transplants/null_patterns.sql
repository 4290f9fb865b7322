WITH patterns AS (
    SELECT id, efs, coalesce(string_agg(name, ',' ORDER BY name) FILTER (missing), '') AS pattern,
        count(*) FILTER (missing)::INT AS null_columns
    FROM (
        UNPIVOT (SELECT id, efs, COLUMNS(* EXCLUDE (id, src, efs, efs_time)) IS NULL
            FROM transplants WHERE src = 'train')
        ON COLUMNS(* EXCLUDE (id, efs)) INTO NAME name VALUE missing)
    GROUP BY id, efs
)
SELECT pattern, null_columns, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
    (sum(count(*)) OVER (PARTITION BY null_columns))::BIGINT AS n_same_count, avg(efs) AS event_rate
FROM patterns GROUP BY pattern, null_columns
