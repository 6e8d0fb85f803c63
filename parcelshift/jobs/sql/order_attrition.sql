-- needs: latest_batch, shipped_packages, order_costs, complete_orders, model_table
SELECT period, latest_batch.batch_date, count(*) AS n_routed, count(shipped.order_id) AS n_shipped,
    count(order_costs.order_id) AS n_costed, count(order_costs.cpo) AS n_invoiced,
    count(complete_orders.order_id) AS n_complete, count(model_table.order_id) AS n_modelled,
    n_modelled / n_routed AS kept_share
FROM latest_batch
LEFT JOIN (SELECT DISTINCT period, order_id FROM shipped_packages) AS shipped USING (period, order_id)
LEFT JOIN order_costs USING (period, order_id)
LEFT JOIN complete_orders USING (period, order_id)
LEFT JOIN model_table USING (period, order_id)
GROUP BY period, latest_batch.batch_date
