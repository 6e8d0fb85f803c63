-- needs: periods, local_items
SELECT period, order_id, batch_id, batch_date, batch_hour, zipcode
FROM local_items
JOIN periods ON local_dttm >= start_date + INTERVAL 6 HOUR AND local_dttm < end_date + INTERVAL 6 HOUR
WHERE is_normal
QUALIFY row_number() OVER (
    PARTITION BY period, order_id ORDER BY batch_dttm DESC, batch_id DESC, zipcode NULLS LAST) = 1
