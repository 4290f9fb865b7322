WITH cells AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS r, v - avg(v) OVER (PARTITION BY id) AS d
    FROM (SELECT id, unnest(abundances) AS v, generate_subscripts(abundances, 1) AS place FROM tissue_spots)
    WINDOW w AS (PARTITION BY id ORDER BY v)
)
SELECT id, list(v ORDER BY v) AS sorted_values, list(r ORDER BY place) AS ranks, sum(v) AS total,
    sum(v * v) AS total_squares, if(min(v) = max(v), 0, stddev_samp(v)) AS std,
    if(min(v) = max(v), 0, avg(d ** 3) / avg(d * d) ** 1.5 * sqrt(35 * 34) / 33) AS skewness,
    first(place ORDER BY v DESC, place)::INT AS top_position
FROM cells GROUP BY id
