-- needs: shipment_details, predicted_charges
SELECT *, if(n_unmeasured = 0 AND ship_volume > 0, product_volume / ship_volume, NULL) AS fill_rate
FROM (
    SELECT tracking_number, count(*) AS n_lines, count(*) - count(line_volume) AS n_unmeasured,
        sum(line_volume) AS product_volume
    FROM shipment_details
    GROUP BY ALL
)
LEFT JOIN (SELECT tracking_number, max(ship_volume) AS ship_volume FROM predicted_charges GROUP BY ALL)
    USING (tracking_number)
