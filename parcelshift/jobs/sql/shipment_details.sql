-- needs: eligible_sites
SELECT *, shipment_tracking_number AS tracking_number, trim(ffmcenter_name, E' \t\n\r') AS site,
    product_length * product_width * product_height * shipment_quantity AS volume,
    if(isnan(volume), NULL, volume) AS line_volume
FROM shipment_lines
JOIN products USING (product_part_number)
WHERE shipment_tracking_number IS NOT NULL AND cartonization_flag AND product_company_description = 'Core'
    AND trim(ffmcenter_name, E' \t\n\r') IN (SELECT site FROM eligible_sites)
