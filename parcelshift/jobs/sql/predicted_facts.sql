-- needs: order_facts
SELECT * REPLACE (
    cpo_predicted AS cpo, cpp_predicted AS cpp, tcpo_pred AS tcpo, tcpp_predicted AS tcpp, upo_pred AS upo,
    num_shipments_order_pred AS num_shipments_order, num_shipments_order_pred_fedex AS num_shipments_order_fedex,
    num_shipments_order_pred_ontrac AS num_shipments_order_ontrac,
    max_ship_zone_exp AS max_ship_zone, avg_ship_zone_exp AS avg_ship_zone,
    ship_weight_predicted AS ship_weight, actual_weight_pred AS actual_weight, dim_weight_pred AS dim_weight)
FROM order_facts
