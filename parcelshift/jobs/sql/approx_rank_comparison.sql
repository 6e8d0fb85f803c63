-- needs: compared_values = carrier_predicted_costs, rank_tests
SELECT test AS carrier, n_treated, n_control, 1 - u / nullif(n_treated * n_control, 0) AS prob_lower FROM rank_tests
