-- Each shipped package with each of its predictions, the whole of which is kept in `prediction`.
-- needs: periods, site_rates, shipped_packages, predicted_charges
SELECT period, tracking_number, order_id, if(cost IS NULL, NULL, carrier) AS carrier_pred, cost AS cost_pred,
    item_count * coalesce(rate, 1.10) AS vcpu_pred, item_count AS units_pred, bill_weight AS ship_weight_pred,
    coalesce(actual_weight, planned_weight) AS actual_weight_pred, dim_weight AS dim_weight_pred,
    ship_zone AS ship_zone_pred, ship_volume, oversize_flag, handling_flag, predicted_charges AS prediction
FROM shipped_packages
JOIN periods USING (period)
JOIN predicted_charges USING (tracking_number)
LEFT JOIN site_rates ON site_rates.site = predicted_charges.site
WHERE ship_date BETWEEN start_date - 10 AND end_date + 10
