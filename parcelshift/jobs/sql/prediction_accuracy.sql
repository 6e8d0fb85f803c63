-- needs: package_costs
SELECT period, carrier, ship_zone, count(*) AS n_rows, avg(cost) AS mean_cost, avg(cost_pred - cost) AS bias,
    avg(abs(cost_pred - cost)) AS mae, avg(pow(cost_pred - cost, 2)) AS mse,
    if(count(DISTINCT round(cost, 2)) > 1, 1 - mse / var_pop(cost), NULL) AS r2
FROM package_costs
WHERE cost IS NOT NULL AND cost_pred IS NOT NULL
GROUP BY period, carrier, ship_zone
