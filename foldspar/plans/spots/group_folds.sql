WITH RECURSIVE slides AS (
    SELECT slide_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, slide_id) AS turn
    FROM tissue_spots WHERE src = 'train' GROUP BY slide_id
), dealt(turn, slide_id, place, loads) AS (
    SELECT 0::BIGINT, NULL::BIGINT, NULL::INT, [0, 0, 0, 0, 0, 0]::BIGINT[]
    UNION ALL
    SELECT s.turn, s.slide_id, list_position(loads, list_min(loads)),
        [loads[f] + if(f = list_position(loads, list_min(loads)), n, 0) FOR f IN range(1, 7)]
    FROM dealt d JOIN slides s ON s.turn = d.turn + 1
)
SELECT id, slide_id, place - 1 AS fold, (SELECT arg_max(loads, turn) FROM dealt)[place] AS fold_size
FROM tissue_spots JOIN dealt USING (slide_id) WHERE src = 'train'
