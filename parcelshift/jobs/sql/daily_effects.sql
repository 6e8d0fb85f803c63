-- needs: stratum_crossfit_scores, model_table
SELECT metric, batch_date, treated, count(*) AS n_orders, avg(y) AS mean_cost, avg(g0) AS expected_cost,
    avg(y - g0) AS excess, stddev_pop(y - g0) / sqrt(count(g0)) AS std_error
FROM stratum_crossfit_scores
JOIN model_table USING (period, order_id, treated)
GROUP BY ALL
