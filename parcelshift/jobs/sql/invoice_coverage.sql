-- needs: services, shipped_packages, best_invoices, package_predictions
SELECT period, batch_date, coalesce(services.carrier, 'unknown') AS carrier, count(*) AS n_packages,
    count(cost) AS n_invoiced, count(predicted) AS n_predicted, count(cost) FILTER (predicted IS NULL) AS n_lost,
    count(cost) / count(*) AS invoiced_share
FROM shipped_packages
LEFT JOIN services ON carrier_code = code
LEFT JOIN best_invoices USING (period, tracking_number)
LEFT JOIN (SELECT DISTINCT period, tracking_number, true AS predicted FROM package_predictions)
    USING (period, tracking_number)
GROUP BY ALL
