-- needs: priced_predictions
SELECT carrier AS test, treated, round(cost, 2) AS y FROM priced_predictions
