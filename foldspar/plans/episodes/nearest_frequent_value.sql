WITH rounded AS (
    SELECT id, src, round_even(length_minutes, 0) AS whole_minutes FROM episodes
), frequent AS (
    SELECT whole_minutes AS f FROM rounded WHERE src = 'train' AND whole_minutes IS NOT NULL
    GROUP BY 1 HAVING count(*) >= 5
), moves AS (
    SELECT whole_minutes, first(f ORDER BY abs(f - whole_minutes), f) AS nearest
    FROM (SELECT DISTINCT whole_minutes FROM rounded), frequent GROUP BY 1
)
SELECT id, whole_minutes, moves.nearest, moves.nearest <> whole_minutes AS moved
FROM rounded LEFT JOIN moves USING (whole_minutes)
