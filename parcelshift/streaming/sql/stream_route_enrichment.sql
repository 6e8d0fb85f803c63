-- needs: local_items, route_features
SELECT DISTINCT order_id, batch_id, batch_date, zipcode, min_zone, num_lz_fc
FROM local_items
LEFT JOIN route_features USING (batch_date, zipcode)
WHERE is_normal AND zipcode IS NOT NULL
