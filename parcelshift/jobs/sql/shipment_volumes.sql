-- needs: shipment_details
SELECT tracking_number, order_id, site, product_part_number, shipment_quantity, line_volume FROM shipment_details
