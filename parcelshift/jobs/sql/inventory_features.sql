-- needs: stocked_sites
WITH last_days AS (
    SELECT period, order_id, batch_date, units_in_order,
        min(ship_zone) AS ship_zone, count(DISTINCT partnumber) AS count_parts
    FROM stocked_sites
    GROUP BY period, order_id, batch_date, units_in_order
    HAVING count(ship_zone) > 0
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY period, order_id)
), sites AS (
    SELECT period, order_id, batch_date, ship_zone, site, count(DISTINCT partnumber) AS n_parts
    FROM stocked_sites
    GROUP BY ALL
)
SELECT period, order_id, ship_zone AS min_zone_inv,
    count(*) FILTER (n_parts = units_in_order) AS num_lz_fc_inv_shipcomplete,
    bool_or(n_parts = units_in_order)::INT AS ship_complete_inv_lzfc,
    (count_parts = units_in_order)::INT AS lz_fc_inv_all_fc,
    max(n_parts) / units_in_order AS percent_inv_lzfc, count_parts, units_in_order
FROM last_days
JOIN sites USING (period, order_id, batch_date, ship_zone)
GROUP BY period, order_id, ship_zone, count_parts, units_in_order
