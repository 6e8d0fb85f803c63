-- needs: eligible_sites
SELECT batch_id, trim(fc_name, E' \t\n\r') AS site, partnumber, quantity_available
FROM batch_inventory
WHERE trim(fc_name, E' \t\n\r') IN (SELECT site FROM eligible_sites)
