WITH used AS (
    SELECT id, held::INT AS fold, id % 5 = held AS own, length_minutes AS x, listening_minutes AS y
    FROM episodes, range(5) folds(held) WHERE src = 'train' AND listening_minutes IS NOT NULL
), edges AS (
    SELECT fold, list_distinct([round(q, 9) FOR q IN qs]) AS es
    FROM (SELECT fold, quantile_cont(x, [i / 300 FOR i IN range(1, 300)]) AS qs FROM used WHERE NOT own GROUP BY fold)
), binned AS (
    SELECT used.*, if(x IS NULL, -1, coalesce(len([e FOR e IN es IF e < x]), 0))::INT AS bin
    FROM used LEFT JOIN edges USING (fold)
)
SELECT id, fold, bin,
    coalesce(avg(y) FILTER (NOT own) OVER (PARTITION BY fold, bin), avg(y) FILTER (NOT own) OVER (PARTITION BY fold))
        AS encoding
FROM binned QUALIFY own
