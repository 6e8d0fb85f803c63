-- needs: eligible_routes
WITH zones AS (
    SELECT route_date, zipcode, site, min(ship_zone) AS ship_zone,
        min(min(ship_zone)) OVER (PARTITION BY route_date, zipcode) AS min_zone
    FROM eligible_routes
    WHERE ship_zone IS NOT NULL
    GROUP BY route_date, zipcode, site
)
SELECT *, count(*) FILTER (ship_zone = min_zone) OVER (PARTITION BY route_date, zipcode) AS num_lz_fc FROM zones
