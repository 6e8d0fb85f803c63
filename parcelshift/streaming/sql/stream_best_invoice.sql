-- needs: carrier_charges
SELECT carrier, tracking_number, rank_amount, cost, base_cost, bill_weight
FROM carrier_charges
WHERE tracking_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carrier, tracking_number
    ORDER BY round(rank_amount, 2) DESC NULLS LAST, round(cost, 2) DESC NULLS LAST,
        round(base_cost, 2) DESC NULLS LAST, bill_weight DESC NULLS LAST) = 1
