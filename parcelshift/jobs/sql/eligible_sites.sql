SELECT location_key, trim(location_code, E' \t\n\r') AS site
FROM locations
WHERE site = 'KELP2'
    OR (fulfillment_active AND coalesce(location_warehouse_type, 0) = 0 AND location_active_warehouse = 1
        AND product_company_description = 'Core' AND site <> 'VOID0')
