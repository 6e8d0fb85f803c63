-- The one-sided Mann-Whitney test in its textbook form, from the sum of midranks.
-- needs: compared_values, normal_grid
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY test, y) AS tied,
        rank() OVER (PARTITION BY test ORDER BY y) + (tied - 1) / 2 AS midrank
    FROM compared_values
), tests AS (
    SELECT test, count(*) FILTER (treated = 1) AS n_treated, count(*) FILTER (treated = 0) AS n_control,
        avg(y) FILTER (treated = 1) - avg(y) FILTER (treated = 0) AS difference,
        sum(midrank * treated) - n_treated * (n_treated + 1) / 2 AS u,
        CASE WHEN n_treated * n_control > 0 AND min(y) < max(y) THEN
            (u - n_treated * n_control / 2 + 0.5)
            / sqrt(n_treated * n_control / 12 * (count(*) + 1 - sum(tied * tied - 1) / (count(*) * (count(*) - 1))))
        END AS z
    FROM ranked
    GROUP BY test
)
SELECT *, abs((z > 0)::INT - (SELECT avg(exp(-z * z / divisor)) / 2 FROM normal_grid)) AS p_value FROM tests
