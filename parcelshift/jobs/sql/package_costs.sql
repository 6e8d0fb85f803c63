-- needs: site_rates, predicted_packages, best_invoices
SELECT predicted_packages.* EXCLUDE (prediction),
    (bill.cost IS NOT NULL)::INT AS invoiced, (bill.base_cost IS NULL)::INT AS null_invoice,
    if(invoiced = 1, bill.carrier, NULL) AS carrier, bill.cost,
    if(invoiced = 1, units_pred * coalesce(rate, 1.10), 0) AS vcpu,
    if(invoiced = 1, units_pred, 0) AS units,
    if(invoiced = 1, bill.bill_weight, 0) AS ship_weight,
    if(invoiced = 1, if(bill.carrier = 'fedex', bill.actual_weight, actual_weight_pred), 0) AS actual_weight,
    if(invoiced = 1, if(bill.carrier = 'usps', dim_weight_pred, bill.dim_weight), 0) AS dim_weight,
    if(invoiced = 1, ship_zone_pred, 0) AS ship_zone,
    coalesce(if(invoiced = 1, bill.base_cost, prediction.base_cost), 0) AS base_cost,
    coalesce(if(invoiced = 1, bill.fuel_surch, prediction.fuel_surch), 0) AS fuel_surch,
    coalesce(if(invoiced = 1, bill.residential_surch, prediction.residential_surch), 0) AS residential_surch,
    coalesce(if(invoiced = 1, bill.handling_surch, prediction.handling_surch), 0) AS handling_surch
FROM predicted_packages
LEFT JOIN best_invoices AS bill USING (period, tracking_number)
LEFT JOIN site_rates USING (site)
