-- needs: eligible_sites
SELECT DISTINCT route_date, zip5 AS zipcode, trim(fcname, E' \t\n\r') AS site, ship_zone
FROM routes
WHERE itemtype = 'N' AND trim(fcname, E' \t\n\r') IN (SELECT site FROM eligible_sites)
