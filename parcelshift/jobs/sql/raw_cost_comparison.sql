-- needs: model_table
SELECT metric, count(*) FILTER (treated = 1) AS n_treated, count(*) FILTER (treated = 0) AS n_control,
    n_treated - n_control AS n_difference,
    avg(y) FILTER (treated = 1) AS mean_treated, avg(y) FILTER (treated = 0) AS mean_control,
    mean_treated - mean_control AS difference,
    difference * count(DISTINCT order_id) / count(DISTINCT batch_date)
        * CASE metric WHEN 'cpo' THEN 1 WHEN 'cpp' THEN avg(num_shipments_order) END AS daily_change,
    365 * daily_change AS annual_change
FROM (VALUES ('cpo'), ('cpp'), ('upo')) AS t(metric)
LEFT JOIN (UNPIVOT model_table ON cpo, cpp, upo INTO NAME metric VALUE y) USING (metric)
GROUP BY metric
