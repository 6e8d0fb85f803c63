-- needs: latest_lines, eligible_stock, lowest_zone_routes
SELECT period, order_id, partnumber, site, batch_date, units_in_order,
    min(ship_zone) AS ship_zone, max(quantity_available) AS quantity_available
FROM latest_lines
JOIN eligible_stock USING (batch_id, partnumber)
LEFT JOIN (SELECT route_date AS batch_date, * FROM lowest_zone_routes) USING (batch_date, zipcode, site)
WHERE quantity_available > 0
GROUP BY ALL
