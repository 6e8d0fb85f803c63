-- needs: local_items
SELECT order_id, count(DISTINCT batch_id) AS n_batches, count(DISTINCT partnumber) AS n_products,
    count(DISTINCT batch_date) AS n_days, min(batch_dttm) AS first_batch_dttm, max(batch_dttm) AS last_batch_dttm
FROM local_items
WHERE order_id NOT IN (SELECT order_id FROM shipment_lines WHERE shipment_tracking_number IS NOT NULL)
GROUP BY order_id
HAVING n_batches > 1
