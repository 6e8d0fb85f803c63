-- needs: selected_facts
SELECT period, order_id, batch_id, batch_date, batch_hour,
    if((batch_date, batch_hour) >= (DATE '2023-09-11', 6), 1, 0) AS treated, tcpo AS cpo, tcpp AS cpp,
    base_cost, fuel_surch, residential_surch, handling_surch, actual_weight, ship_weight, dim_weight,
    oversize_flag, handling_flag, upo, num_shipments_order, num_shipments_order_fedex, num_shipments_order_ontrac,
    num_null_invoice, count(*) OVER (PARTITION BY batch_date) AS num_orders_day, max_ship_zone, avg_ship_zone,
    min_zone, num_lz_fc, num_lz_fc_assort_shipcomplete, ship_complete_assort_lzfc, lz_fc_assort_all_fc,
    min_zone_inv, num_lz_fc_inv_shipcomplete, ship_complete_inv_lzfc, lz_fc_inv_all_fc, percent_inv_lzfc, singles,
    if(isodow(batch_date) >= 5, 1, 0) AS dow_weekend, if(handling_surch > 0, 1, 0) AS handling_surch_ind,
    if(residential_surch > 0, 1, 0) AS residential_surch_ind, if(min_zone = min_zone_inv, 1, 0) AS min_zone_has_inv
FROM selected_facts
