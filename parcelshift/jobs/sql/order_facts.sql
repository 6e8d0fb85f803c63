-- needs: order_costs, route_features, assortment_features, inventory_features
SELECT *, if(units_in_order = 1, 1, 0) AS singles
FROM order_costs
LEFT JOIN route_features USING (batch_date, zipcode)
LEFT JOIN assortment_features USING (period, order_id)
LEFT JOIN inventory_features USING (period, order_id)
