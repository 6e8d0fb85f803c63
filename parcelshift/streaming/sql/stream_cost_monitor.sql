-- needs: priced_predictions
SELECT coalesce(site, 'unknown') AS site, carrier,
    count(*) FILTER (treated = 1) AS n_treated, count(*) FILTER (treated = 0) AS n_control,
    avg(cost) FILTER (treated = 1) AS mean_treated, avg(cost) FILTER (treated = 0) AS mean_control,
    mean_treated - mean_control AS difference
FROM priced_predictions
GROUP BY 1, 2
