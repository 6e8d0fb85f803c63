-- needs: near_site_listings, stocked_sites
WITH demands AS (
    SELECT period, order_id, partnumber, min(min_zone) AS min_zone,
        count(DISTINCT site) FILTER (listed_part IS NOT NULL) AS n_listing
    FROM near_site_listings
    GROUP BY ALL
), stock AS (
    SELECT period, order_id, partnumber, min(ship_zone) AS stock_zone FROM stocked_sites GROUP BY ALL
)
SELECT period, partnumber, count(*) AS n_orders, count(*) FILTER (n_listing = 0) AS n_unlisted,
    count(*) FILTER (n_listing > 0 AND stock_zone IS DISTINCT FROM min_zone) AS n_sold_out,
    avg(n_listing) AS mean_listing_sites
FROM demands
LEFT JOIN stock USING (period, order_id, partnumber)
GROUP BY ALL
