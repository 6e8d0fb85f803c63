WITH lines AS (
    SELECT *, shipment_tracking_number AS tracking_number FROM shipment_lines WHERE shipment_tracking_number IS NOT NULL
)
SELECT *
FROM (
    SELECT order_id, tracking_number, sum(shipment_quantity)::BIGINT AS item_count,
        max(shipment_shipped_dttm)::DATE AS ship_date
    FROM lines
    GROUP BY ALL
)
JOIN (
    SELECT order_id, max(shipment_shipped_dttm)::DATE AS max_ship_date, min(order_placed_dttm) AS first_placed_dttm,
        count(DISTINCT tracking_number) AS n_packages, count(DISTINCT trim(ffmcenter_name, E' \t\n\r')) AS n_sites
    FROM lines
    GROUP BY ALL
) USING (order_id)
