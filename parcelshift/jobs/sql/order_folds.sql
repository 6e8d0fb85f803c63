SELECT DISTINCT order_id, md5('0:' || order_id) AS fingerprint, (('0x' || fingerprint[1:8])::BIGINT % 5)::INT AS fold
FROM order_items
