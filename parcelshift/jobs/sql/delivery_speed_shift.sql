-- needs: model_table, package_costs, best_invoices
WITH transit AS (
    SELECT order_id, shipment_tracking_number AS tracking_number, max(actual_transit_days) AS transit_days
    FROM shipment_lines
    GROUP BY ALL
),
deliveries AS (
    SELECT period, order_id, max(transit_days)::DOUBLE AS max_transit_days, avg(ground_mode) AS ground_share
    FROM (SELECT DISTINCT period, order_id, tracking_number FROM package_costs)
    LEFT JOIN transit USING (order_id, tracking_number)
    LEFT JOIN best_invoices USING (period, tracking_number)
    GROUP BY ALL
)
SELECT metric, min_zone, count(*) FILTER (treated = 1) AS n_treated, count(*) FILTER (treated = 0) AS n_control,
    avg(measured) FILTER (treated = 1) AS mean_treated, avg(measured) FILTER (treated = 0) AS mean_control,
    mean_treated - mean_control AS difference
FROM (FROM deliveries UNPIVOT (measured FOR metric IN (max_transit_days, ground_share)))
JOIN model_table USING (period, order_id)
GROUP BY metric, min_zone
