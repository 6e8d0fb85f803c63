-- Routing rows with their New York time, and whether they are of the studied item type.
SELECT *, timezone('America/New_York', timezone('UTC', batch_dttm)) AS local_dttm,
    local_dttm::DATE AS batch_date, hour(local_dttm)::INT AS batch_hour,
    trim(itemtype, E' \t\n\r') = 'NORMAL' AS is_normal
FROM order_items
