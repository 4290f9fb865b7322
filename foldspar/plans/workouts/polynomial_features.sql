WITH inputs AS (
    SELECT id, (sex = 'male')::INT AS m, [age, height, weight, duration, heart_rate, body_temp] AS v,
        [nullif(x, 0) FOR x IN v] AS nonzero, [if(x > 0, x, NULL) FOR x IN v] AS positive
    FROM workouts
), tuples AS (
    SELECT list([i, j] ORDER BY i, j) FILTER (k = 1) AS pairs, list([i, j, k] ORDER BY i, j, k) AS triples
    FROM range(1, 7) a(i), range(1, 7) b(j), range(1, 7) c(k)
)
SELECT id, [1 / x FOR x IN nonzero] AS reciprocals, [ln(x) FOR x IN positive] AS logs,
    [1 / sqrt(x) FOR x IN positive] AS inverse_roots,
    [v[t[1]] * v[t[2]] FOR t IN pairs IF t[1] <= t[2]] AS products2,
    [v[t[1]] * v[t[2]] * v[t[3]] FOR t IN triples IF t[1] <= t[2] AND t[2] <= t[3]] AS products3,
    [v[t[1]] / nonzero[t[2]] FOR t IN pairs IF t[1] <> t[2]] AS ratios,
    [v[t[1]] * v[t[2]] / nonzero[t[3]] FOR t IN triples IF t[1] <= t[2] AND t[3] NOT IN (t[1], t[2])] AS product_ratios,
    [v[t[1]] / (nonzero[t[2]] * nonzero[t[3]]) FOR t IN triples IF t[2] <= t[3] AND t[1] NOT IN (t[2], t[3])]
        AS ratio_products,
    [v[t[1]] / sqrt(positive[t[2]]) FOR t IN pairs] AS root_ratios,
    [x * m FOR x IN v] || [x * (1 - m) FOR x IN v] AS by_sex
FROM inputs, tuples
