-- needs: shipment_details
SELECT tracking_number, min(order_id) AS order_id, count(*) AS n_lines, sum(shipment_quantity)::BIGINT AS item_count,
    max(shipment_shipped_dttm) AS shipped_dttm
FROM shipment_details
GROUP BY tracking_number
