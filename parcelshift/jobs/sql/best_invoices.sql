-- needs: periods, services, shipped_packages, carrier_charges
SELECT period, tracking_number, site, carrier, (carrier_code NOT IN ('FDXON', 'FDXST', 'FDX2D'))::INT AS ground_mode,
    base_cost, fuel_surch, residential_surch, handling_surch, cost, bill_weight, actual_weight, dim_weight
FROM shipped_packages
JOIN periods USING (period)
JOIN services ON carrier_code = code
JOIN carrier_charges USING (tracking_number, carrier)
WHERE carrier = 'usps' OR charge_date BETWEEN start_date - 10 AND end_date + 10
QUALIFY row_number() OVER (
    PARTITION BY period, tracking_number
    ORDER BY round(rank_amount, 2) DESC NULLS LAST, round(cost, 2) DESC NULLS LAST, round(base_cost, 2) DESC NULLS LAST,
        round(fuel_surch, 2) DESC NULLS LAST, round(residential_surch, 2) DESC NULLS LAST,
        round(handling_surch, 2) DESC NULLS LAST, bill_weight DESC NULLS LAST, actual_weight DESC NULLS LAST,
        dim_weight DESC NULLS LAST) = 1
