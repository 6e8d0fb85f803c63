-- needs: near_site_listings
WITH alone AS (
    SELECT period, order_id, count(DISTINCT listed_part) = min(units_in_order) AS lists_all
    FROM near_site_listings
    GROUP BY period, order_id, site
), together AS (
    SELECT period, order_id, count(DISTINCT listed_part) = min(units_in_order) AS list_all
    FROM near_site_listings
    GROUP BY period, order_id
)
SELECT period, order_id, count(*) FILTER (lists_all) AS num_lz_fc_assort_shipcomplete,
    bool_or(lists_all)::INT AS ship_complete_assort_lzfc, bool_or(list_all)::INT AS lz_fc_assort_all_fc
FROM alone
JOIN together USING (period, order_id)
GROUP BY period, order_id
