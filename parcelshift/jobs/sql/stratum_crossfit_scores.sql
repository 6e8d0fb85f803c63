-- needs: model_table, order_folds
WITH orders AS (
    SELECT metric, period, order_id, treated, fold, y,
        (num_shipments_order > 1)::INT * 4 + least(floor(ship_weight / 15), 3) AS stratum
    FROM (UNPIVOT model_table ON cpo, cpp INTO NAME metric VALUE y)
    JOIN order_folds USING (order_id)
), predictions AS (
    SELECT cell.metric, cell.stratum, cell.fold,
        coalesce(avg(y) FILTER (treated = 0 AND training.stratum = cell.stratum), avg(y) FILTER (treated = 0)) AS g0,
        coalesce(avg(y) FILTER (treated = 1 AND training.stratum = cell.stratum), avg(y) FILTER (treated = 1)) AS g1,
        coalesce(avg(treated) FILTER (training.stratum = cell.stratum), avg(treated)) AS share
    FROM (SELECT DISTINCT metric, stratum, fold FROM orders) AS cell
    LEFT JOIN orders AS training ON training.metric = cell.metric AND training.fold <> cell.fold
    GROUP BY ALL
)
SELECT metric, period, order_id, treated, fold, y, g0, g1,
    CASE WHEN share < 0.01 THEN 0.01 WHEN share > 0.99 THEN 0.99 ELSE share END AS m,
    g1 - g0 + treated * (y - g1) / m - (1 - treated) * (y - g0) / (1 - m) AS score
FROM orders
JOIN predictions USING (metric, stratum, fold)
