-- needs: labelled_orders, complete_orders, model_table
WITH complete AS (
    SELECT *, ship_weight > 0 AND actual_weight > 0 AS weighed, ship_weight - actual_weight <= -1 AS light
    FROM complete_orders
)
SELECT labelled.treated, count(*) AS n_orders, count(*) FILTER (labelled.num_null_invoice = 1) AS one_uninvoiced,
    count(*) - count(weighed) AS incomplete,
    count(*) FILTER (complete.actual_weight = 0) AS zero_actual_weight,
    count(*) FILTER (complete.ship_weight = 0) AS zero_ship_weight,
    count(*) FILTER (weighed AND complete.upo = 0) AS zero_units, count(*) FILTER (weighed AND light) AS underweight,
    count(*) FILTER (weighed AND NOT light AND complete.cpo = 0) AS zero_cost, count(model_table.cpo) AS n_kept
FROM labelled_orders AS labelled
LEFT JOIN complete USING (period, order_id)
LEFT JOIN model_table USING (period, order_id)
GROUP BY labelled.treated
