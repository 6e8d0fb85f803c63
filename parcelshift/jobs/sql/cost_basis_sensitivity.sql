-- needs: order_facts, predicted_facts
WITH bases AS (
    SELECT 'invoice' AS basis, * FROM order_facts UNION ALL SELECT 'predicted', * FROM predicted_facts
), settings AS (
    SELECT *, unnest([true, true, false, false]) AS with_variable_cost,
        unnest([true, false, true, false]) AS with_packaging
    FROM bases
), orders AS (
    SELECT basis, with_variable_cost, with_packaging, (batch_date, batch_hour) >= (DATE '2023-09-11', 6) AS treated,
        if(with_variable_cost, tcpo, cpo) + if(with_packaging, 1.3::DOUBLE, 0) * num_shipments_order AS cpo,
        if(with_variable_cost, tcpp, cpp) + if(with_packaging, 1.3::DOUBLE, 0) AS cpp
    FROM settings
    WHERE ship_weight > 0 AND actual_weight > 0 AND ship_weight - actual_weight > -1
        AND COLUMNS(['dim_weight', 'upo', 'min_zone', 'lz_fc_assort_all_fc', 'min_zone_inv']) IS NOT NULL
)
SELECT basis, with_variable_cost, with_packaging, metric,
    count(*) FILTER (treated) AS n_treated, count(*) FILTER (NOT treated) AS n_control,
    avg(y) FILTER (treated) - avg(y) FILTER (NOT treated) AS difference
FROM (
    SELECT if(i & 1 = 0, 'invoice', 'predicted') AS basis, i & 2 = 0 AS with_variable_cost, i & 4 = 0 AS with_packaging,
        if(i & 8 = 0, 'cpo', 'cpp') AS metric
    FROM range(16) AS t(i)
)
LEFT JOIN (UNPIVOT (SELECT * FROM orders WHERE cpo > 0) ON cpo, cpp INTO NAME metric VALUE y)
    USING (basis, with_variable_cost, with_packaging, metric)
GROUP BY ALL
