-- Each order line with each near site. `listed_part` is the line's product if that site lists it.
-- needs: latest_lines, lowest_zone_routes
WITH near_sites AS (
    SELECT route_date AS batch_date, * FROM lowest_zone_routes WHERE ship_zone = min_zone
), listings AS (
    SELECT DISTINCT inv_date AS batch_date, trim(location_code, E' \t\n\r') AS site,
        product_part_number AS partnumber, product_part_number AS listed_part
    FROM assortment
    WHERE NOT discontinued
)
SELECT period, order_id, partnumber, units_in_order, min_zone, site, listed_part
FROM latest_lines
JOIN near_sites USING (batch_date, zipcode)
LEFT JOIN listings USING (batch_date, site, partnumber)
