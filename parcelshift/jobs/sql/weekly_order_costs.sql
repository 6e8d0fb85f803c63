-- needs: periods = weeks, order_costs
SELECT study_period AS period, start_date AS week_start, end_date AS week_end, order_costs.* EXCLUDE (period)
FROM order_costs
JOIN periods ON periods.period = order_costs.period
