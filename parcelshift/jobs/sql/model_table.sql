-- needs: complete_orders
SELECT *,
    coalesce((ship_weight - avg(ship_weight) OVER ()) / nullif(stddev_pop(ship_weight) OVER (), 0), 0)
        AS ship_weight_scaled,
    coalesce((actual_weight - avg(actual_weight) OVER ()) / nullif(stddev_pop(actual_weight) OVER (), 0), 0)
        AS actual_weight_scaled,
    coalesce((dim_weight - avg(dim_weight) OVER ()) / nullif(stddev_pop(dim_weight) OVER (), 0), 0)
        AS dim_weight_scaled,
    coalesce((upo - avg(upo) OVER ()) / nullif(stddev_pop(upo) OVER (), 0), 0)
        AS upo_scaled,
    coalesce((batch_hour - avg(batch_hour) OVER ()) / nullif(stddev_pop(batch_hour) OVER (), 0), 0)
        AS batch_hour_scaled,
    if(num_shipments_order_fedex > 0, 1, 0) AS carrier_fedex, if(num_shipments_order_ontrac > 0, 1, 0) AS carrier_ontrac
FROM complete_orders
WHERE ship_weight > 0 AND actual_weight > 0 AND cpo > 0 AND ship_weight - actual_weight > -1
