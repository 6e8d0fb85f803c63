SELECT *, ((row_number() OVER (PARTITION BY treated ORDER BY md5('0:' || order_id), order_id) - 1) % 5)::INT AS fold
FROM (SELECT order_id, (max(batch_dttm) >= TIMESTAMP '2023-09-11 10:00')::INT AS treated FROM order_items GROUP BY ALL)
