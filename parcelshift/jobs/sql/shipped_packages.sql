-- needs: periods, shipment_details, latest_batch
WITH packages AS (
    SELECT period, tracking_number, order_id, site, carrier_code,
        if(isnan(shipment_planned_weight), NULL, shipment_planned_weight) AS planned_weight,
        sum(shipment_quantity) OVER (PARTITION BY period, tracking_number)::BIGINT AS item_count
    FROM shipment_details
    JOIN periods ON order_placed_dttm::DATE BETWEEN start_date - 10 AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY period, tracking_number
        ORDER BY order_id, site, carrier_code NULLS LAST, planned_weight NULLS LAST) = 1
)
SELECT packages.*, batch_id, batch_date FROM packages JOIN latest_batch USING (period, order_id)
