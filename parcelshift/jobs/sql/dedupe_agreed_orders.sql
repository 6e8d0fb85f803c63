-- needs: periods = weeks, weekly_order_costs
WITH orders AS (
    SELECT order_id, count(*) AS n_weeks, count(DISTINCT round(cpo, 2)) = 1 AS agreed, max(week_start) AS last_week
    FROM weekly_order_costs
    GROUP BY order_id
)
SELECT order_id, week_start, batch_date, cpo, n_weeks, (count(*) OVER (PARTITION BY order_id) > 1)::INT AS conflict
FROM weekly_order_costs
JOIN orders USING (order_id)
WHERE NOT agreed OR week_start = last_week
