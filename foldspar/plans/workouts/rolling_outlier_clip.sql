WITH banded AS (
    SELECT id, y, avg(y) OVER w - 3.090232 * stddev_samp(y) OVER w AS lower_bound,
        avg(y) OVER w + 3.090232 * stddev_samp(y) OVER w AS upper_bound
    FROM (SELECT *, ln(1 + calories) AS y FROM workouts WHERE calories > 0)
    WHERE src IN ('train', 'org') AND duration * heart_rate IS NOT NULL
    WINDOW w AS (ORDER BY duration * heart_rate, id ROWS BETWEEN 150 PRECEDING AND 149 FOLLOWING)
)
SELECT id, lower_bound, upper_bound, least(greatest(y, lower_bound), upper_bound) AS clipped,
    round_even(exp(clipped) - 1, 0)::BIGINT AS clipped_calories
FROM banded
