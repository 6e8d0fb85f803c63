-- needs: latest_batch, package_costs
WITH totals AS (
    SELECT period, order_id, sum(cost) AS cpo, sum(cost_pred) AS cpo_predicted,
        avg(cost) AS cpp, avg(cost_pred) AS cpp_predicted,
        sum(base_cost) AS base_cost, sum(fuel_surch) AS fuel_surch,
        sum(residential_surch) AS residential_surch, sum(handling_surch) AS handling_surch,
        count(cost) AS num_shipments_order, count(cost_pred) AS num_shipments_order_pred,
        count(*) FILTER (carrier = 'fedex') AS num_shipments_order_fedex,
        count(*) FILTER (carrier = 'ontrac') AS num_shipments_order_ontrac,
        count(*) FILTER (carrier_pred = 'fedex') AS num_shipments_order_pred_fedex,
        count(*) FILTER (carrier_pred = 'ontrac') AS num_shipments_order_pred_ontrac,
        sum(ship_weight) AS ship_weight, sum(ship_weight_pred) AS ship_weight_predicted,
        sum(actual_weight) AS actual_weight, sum(actual_weight_pred) AS actual_weight_pred,
        sum(dim_weight) AS dim_weight, sum(dim_weight_pred) AS dim_weight_pred,
        max(ship_zone) AS max_ship_zone, max(ship_zone_pred) AS max_ship_zone_exp,
        avg(ship_zone) AS avg_ship_zone, avg(ship_zone_pred) AS avg_ship_zone_exp,
        sum(units)::BIGINT AS upo, sum(units_pred)::BIGINT AS upo_pred,
        sum(null_invoice)::BIGINT AS num_null_invoice, sum(ship_volume) AS ship_volume,
        if(sum(oversize_flag) > 1, 1, 0) AS oversize_flag, if(sum(handling_flag) > 1, 1, 0) AS handling_flag,
        sum(vcpu) AS vcpo, sum(vcpu_pred) AS vcpo_pred
    FROM package_costs
    GROUP BY period, order_id
)
SELECT *, cpo + vcpo AS tcpo, cpo_predicted + vcpo_pred AS tcpo_pred,
    tcpo / nullif(num_shipments_order, 0) AS tcpp, tcpo_pred / nullif(num_shipments_order_pred, 0) AS tcpp_predicted
FROM latest_batch
JOIN totals USING (period, order_id)
