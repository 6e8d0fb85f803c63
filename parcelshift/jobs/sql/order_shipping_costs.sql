-- needs: periods = whole_range, order_costs
SELECT * EXCLUDE (period, vcpo, vcpo_pred, tcpo, tcpo_pred, tcpp, tcpp_predicted) FROM order_costs
