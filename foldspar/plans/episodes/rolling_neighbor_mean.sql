WITH predicted AS (
    SELECT id, listening_minutes AS y, (count(*) OVER w)::INT AS neighbors,
        avg(listening_minutes) OVER w AS neighbor_mean
    FROM episodes WHERE src = 'train' AND listening_minutes IS NOT NULL
    WINDOW w AS (
        ORDER BY length_minutes NULLS LAST, id ROWS BETWEEN 150 PRECEDING AND 149 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT id, neighbors, neighbor_mean, sqrt(avg((y - neighbor_mean) ** 2) OVER ()) AS rmse FROM predicted
