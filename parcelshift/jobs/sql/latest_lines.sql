-- needs: periods, local_items
SELECT DISTINCT period, order_id, partnumber, batch_id, zipcode, batch_date,
    count(DISTINCT partnumber) OVER (PARTITION BY period, order_id) AS units_in_order
FROM local_items
JOIN periods ON batch_date BETWEEN start_date AND end_date
WHERE is_normal
QUALIFY batch_dttm = max(batch_dttm) OVER (PARTITION BY period, order_id, partnumber)
