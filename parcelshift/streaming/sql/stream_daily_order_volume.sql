-- needs: local_items
SELECT business_date, (business_date >= DATE '2023-09-11')::INT AS treated, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT batch_id) AS n_batches, count(DISTINCT (order_id, batch_id, partnumber)) AS n_lines
FROM (SELECT *, batch_date - (batch_hour < 6)::INT AS business_date FROM local_items WHERE is_normal)
GROUP BY business_date
