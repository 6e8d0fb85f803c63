-- needs: services
WITH predictions AS (
    SELECT tracking_number, ship_date, fc, services.carrier, ship_zone, oversize_flag, add_handling_flag,
        if(isnan(COLUMNS('rate|fuel|amount|weight|package')), NULL, COLUMNS('rate|fuel|amount|weight|package'))
    FROM predicted_costs
    JOIN services ON predicted_costs.carrier = code
    WHERE segment NOT IN ('Dropship', 'Pharmacy')
)
SELECT tracking_number, ship_date, trim(fc, E' \t\n\r') AS site, carrier, base_rate AS base_cost,
    coalesce(fuel, 0) AS fuel_surch, coalesce(resi_amount, 0) AS residential_surch,
    coalesce(handling_weight_amt, 0) + coalesce(oversize_amount, 0) AS handling_surch,
    base_cost + fuel_surch + residential_surch + handling_surch AS cost,
    bill_weight_oversize_included AS bill_weight, actual_weight, dim_weight, coalesce(ship_zone, 0) AS ship_zone,
    package_length * package_width * package_height AS ship_volume, oversize_flag, add_handling_flag AS handling_flag
FROM predictions
