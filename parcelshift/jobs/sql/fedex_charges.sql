WITH lines AS (
    SELECT shipment_tracking_number, order_placed_dttm,
        if(isnan(COLUMNS('amt|amount|discount|weight|package')), NULL, COLUMNS('amt|amount|discount|weight|package')),
        miscellaneous_service_charge1_code_key AS charge_code
    FROM fedex_invoices
    WHERE bill_to_account NOT IN ('X901', 'X902', 'X903', 'X904', 'X905')
), amounts AS (
    SELECT *, if(charge_code = 2869, miscellaneous1_amount, 0) AS oversize,
        coalesce(fuel_surcharge_amount, 0) + coalesce(residential_delivery_amount, 0)
            + coalesce(additional_handling_amount, 0) AS fees
    FROM lines
)
SELECT shipment_tracking_number AS tracking_number, order_placed_dttm::DATE AS charge_date,
    freight_amt AS base_cost, fuel_surcharge_amount AS fuel_surch, residential_delivery_amount AS residential_surch,
    additional_handling_amount + oversize AS handling_surch,
    freight_amt + oversize + fees + coalesce(earned_discount, 0) + coalesce(performance_pricing_discount, 0) AS cost,
    coalesce(freight_amt, 0) + fees AS rank_amount, bill_weight, original_weight AS actual_weight,
    round(package_length * package_width * package_height / 166) AS dim_weight
FROM amounts
