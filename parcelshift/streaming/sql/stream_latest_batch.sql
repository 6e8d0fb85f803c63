-- needs: local_items
SELECT order_id, batch_id, batch_dttm, batch_date, batch_hour, zipcode,
    (local_dttm >= TIMESTAMP '2023-09-11 06:00')::INT AS treated
FROM local_items
WHERE is_normal
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_dttm DESC, batch_id DESC, zipcode NULLS LAST) = 1
