SELECT tracking_number, ship_date, max(if(isnan(base_rate), NULL, base_rate)) AS predicted_base,
    max(if(isnan(ground_service_charge_cost), NULL, ground_service_charge_cost)) AS invoiced_base,
    coalesce(invoiced_base, predicted_base, 0) AS base_cost, (invoiced_base IS NULL)::INT AS null_invoice
FROM predicted_costs
LEFT JOIN ontrac_invoices ON tracking_number = shipment_tracking_number AND abs(invoice_date - ship_date) <= 10
WHERE carrier = 'ONTRGD' AND tracking_number IS NOT NULL AND ship_date IS NOT NULL
GROUP BY tracking_number, ship_date
