-- needs: predicted_charges
SELECT *, (ship_date >= DATE '2023-09-11')::INT AS treated
FROM predicted_charges
WHERE cost IS NOT NULL AND ship_date IS NOT NULL
