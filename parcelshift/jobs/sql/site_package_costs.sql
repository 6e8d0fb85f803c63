-- needs: best_invoices
SELECT struct_pack(site, carrier) AS test, (period = 'treatment')::INT AS treated, round(cost, 2) AS y
FROM best_invoices
WHERE cost IS NOT NULL
