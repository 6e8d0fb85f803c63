-- needs: predicted_charges
SELECT date_trunc('month', ship_date)::DATE AS month_start, last_day(ship_date) AS month_end,
    coalesce(site, 'unknown') AS site, carrier,
    count(*) AS n_rows, count(cost) AS n_priced, sum(cost) AS total_cost, avg(cost) AS mean_cost
FROM predicted_charges
WHERE ship_date BETWEEN DATE '2023-08-01' AND DATE '2023-09-30'
GROUP BY ALL
