-- needs: latest_lines, route_features, stocked_sites
WITH demands AS (
    SELECT period, order_id, partnumber, min(min_zone) AS ideal_zone
    FROM latest_lines
    JOIN route_features USING (batch_date, zipcode)
    GROUP BY ALL
), stock AS (
    SELECT period, order_id, partnumber, min(ship_zone) AS stock_zone FROM stocked_sites GROUP BY ALL
)
SELECT period, partnumber, count(*) AS n_orders, count(*) - count(stock_zone) AS n_unstocked,
    count(*) FILTER (stock_zone > ideal_zone) AS n_farther, avg(stock_zone - ideal_zone) AS mean_extra_zones
FROM demands
LEFT JOIN stock USING (period, order_id, partnumber)
GROUP BY ALL
