-- needs: carrier_charges
SELECT tracking_number, count(*) AS n_lines, count(DISTINCT carrier) AS n_carriers,
    count(DISTINCT round(cost, 2)) AS n_amounts, sum(round(cost, 2)) AS total_cost, max(round(cost, 2)) AS max_cost,
    round(total_cost - max_cost, 2) AS extra_cost
FROM carrier_charges
WHERE tracking_number IS NOT NULL AND cost IS NOT NULL
GROUP BY tracking_number
HAVING count(*) > 1
