WITH sides AS (
    SELECT threshold::INT AS threshold,
        count(depression) FILTER (age <= threshold) AS n_low, count(depression) - n_low AS n_high,
        count(*) FILTER (age <= threshold AND depression = 1) AS a, count(*) FILTER (depression = 1) - a AS b
    FROM range(20, 41) cuts(threshold) LEFT JOIN survey_answers ON src = 'train' GROUP BY cuts.threshold
)
SELECT threshold, n_low, n_high, a / nullif(n_low, 0) AS rate_low, b / nullif(n_high, 0) AS rate_high,
    (greatest(a * (n_high - b), b * (n_low - a)) + (a * (n_low - a) + b * (n_high - b)) / 2)
        / nullif((a + b) * (n_low + n_high - a - b), 0) AS auc
FROM sides
