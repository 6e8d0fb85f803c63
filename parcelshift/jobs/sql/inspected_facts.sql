-- needs: order_facts, shipped_packages
WITH latest AS (
    SELECT tracking_number, units, if(isnan(measured_cost), NULL, measured_cost) AS cost,
        if(isnan(measured_weight), NULL, measured_weight) AS weight
    FROM inspections
    QUALIFY inspection_id = max(inspection_id) OVER (PARTITION BY tracking_number)
),
measured AS (
    SELECT period, order_id, sum(cost) AS cost, sum(weight) AS weight, sum(units)::BIGINT AS units, count(*) AS n
    FROM shipped_packages
    JOIN latest USING (tracking_number)
    GROUP BY ALL
)
SELECT order_facts.* REPLACE (
    cost AS cpo, cost / n AS cpp, cost + vcpo AS tcpo, (cost + vcpo) / n AS tcpp, weight AS ship_weight, units AS upo)
FROM order_facts
LEFT JOIN measured USING (period, order_id)
