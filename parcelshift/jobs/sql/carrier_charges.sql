-- needs: fedex_charges
WITH ontrac AS (
    SELECT shipment_tracking_number, invoice_date,
        if(isnan(COLUMNS('charge|fee|weight|package')), NULL, COLUMNS('charge|fee|weight|package'))
    FROM ontrac_invoices
), ontrac_fees AS (
    SELECT *, coalesce(heavy_weight_service_charge_cost, 0) + coalesce(oversize_fee, 0) AS handling,
        coalesce(fuel_surcharge, 0) + coalesce(residential_fee, 0) + handling AS fees
    FROM ontrac
), usps AS (
    SELECT shipment_tracking_number, if(isnan(amount), NULL, amount) AS amount,
        if(isnan(weight), NULL, weight) AS weight
    FROM usps_invoices
)
SELECT 'fedex' AS carrier, * FROM fedex_charges
UNION ALL
SELECT 'ontrac', shipment_tracking_number, invoice_date, ground_service_charge_cost, fuel_surcharge, residential_fee,
    handling, ground_service_charge_cost + fees, coalesce(ground_service_charge_cost, 0) + fees,
    weight, 0, round(package_length * package_width * package_height)
FROM ontrac_fees
UNION ALL
SELECT 'usps', shipment_tracking_number, NULL, amount, 0, 0, 0, amount, amount, weight, 0, 0 FROM usps
