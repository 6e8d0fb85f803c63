-- needs: rank_tests
SELECT metric, coalesce(n_treated, 0) AS n_treated, coalesce(n_control, 0) AS n_control, coalesce(u, 0) AS u, z, p_value
FROM (VALUES ('cpo'), ('cpp')) AS t(metric)
LEFT JOIN rank_tests ON test = metric
