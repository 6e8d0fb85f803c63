-- needs: stratum_crossfit_scores, normal_grid
WITH scored AS (
    SELECT *, nullif(avg(treated) OVER (PARTITION BY metric, fold), 0) AS p
    FROM stratum_crossfit_scores
    WHERE score IS NOT NULL
), terms AS (
    SELECT metric, 'ATE' AS estimand, 1 AS w, score AS v FROM scored
    UNION ALL
    SELECT metric, 'ATTE', treated / p, (treated - m * (1 - treated) / (1 - m)) * (y - g0) / p FROM scored
), solved AS (
    SELECT *, if(bool_and(v IS NOT NULL) OVER pooled, avg(v) OVER pooled / avg(w) OVER pooled, NULL) AS theta
    FROM terms
    WINDOW pooled AS (PARTITION BY metric, estimand)
), effects AS (
    SELECT metric, estimand, count(solved.metric) AS n_orders, min(theta) AS estimate,
        sqrt(avg(pow(v - w * theta, 2)) / n_orders) / avg(w) AS std_error, estimate / nullif(std_error, 0) AS t_stat
    FROM (VALUES ('cpo', 'ATE'), ('cpo', 'ATTE'), ('cpp', 'ATE'), ('cpp', 'ATTE')) AS t(metric, estimand)
    LEFT JOIN solved USING (metric, estimand)
    GROUP BY metric, estimand
)
SELECT *, (SELECT avg(exp(-t_stat * t_stat / divisor)) FROM normal_grid) AS p_value,
    estimate - 1.959964 * std_error AS ci_low, estimate + 1.959964 * std_error AS ci_high
FROM effects
