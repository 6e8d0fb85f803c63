-- needs: local_items
SELECT event_name, valid_from, valid_to, valid_to = TIMESTAMP '2099-12-31' AS open_ended,
    count(DISTINCT order_id) AS n_orders
FROM change_events
LEFT JOIN local_items ON is_normal AND local_dttm >= valid_from AND local_dttm < valid_to
WHERE valid_from BETWEEN TIMESTAMP '2023-09-02' AND TIMESTAMP '2023-09-15'
GROUP BY ALL
