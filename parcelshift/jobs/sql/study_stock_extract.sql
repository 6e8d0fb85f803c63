-- needs: latest_lines, eligible_stock
SELECT batch_date, eligible_stock.*
FROM (SELECT DISTINCT batch_date, batch_id FROM latest_lines)
JOIN eligible_stock USING (batch_id)
