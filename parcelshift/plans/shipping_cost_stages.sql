-- Shipping cost per order for one date range, without site variable cost, in Spark SQL.
--
-- Besides the source tables of the cost calculation, a script can read:
--   routings     order items of the studied item type, with their local batch_date and batch_hour
--   shipments    shipment lines in scope, with their site and carrier
--   charges      invoice lines of all carriers; a package's highest `line` is its main one
--   predictions  predicted charges in scope
-- Its parameters are start_date, end_date, start_utc, end_utc, padding_days and min_flagged_packages.

-- stage: last_batches
SELECT order_id, batch_id, batch_date, batch_hour, zipcode
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id ORDER BY batch_dttm DESC, batch_id DESC, zipcode NULLS LAST) AS place
    FROM {routings}
    WHERE batch_dttm >= :start_utc AND batch_dttm < :end_utc
)
WHERE place = 1

-- stage: packages
SELECT tracking_number, sum(shipment_quantity) AS item_count,
    min(struct(
        order_id, site, carrier_code IS NULL, carrier_code,
        shipment_planned_weight IS NULL, shipment_planned_weight AS planned_weight, carrier)) AS first_line
FROM {shipments}
WHERE order_placed_dttm >= CAST(date_sub(:start_date, :padding_days) AS TIMESTAMP_NTZ)
    AND order_placed_dttm < CAST(date_add(:end_date, 1) AS TIMESTAMP_NTZ)
GROUP BY tracking_number

-- stage: main_lines
SELECT tracking_number,
    max(line) FILTER (WHERE carrier = 'fedex') AS fedex,
    max(line) FILTER (WHERE carrier = 'ontrac') AS ontrac,
    max(line) FILTER (WHERE carrier = 'usps') AS usps
FROM {charges}
WHERE carrier = 'usps'
    OR charge_date BETWEEN date_sub(:start_date, :padding_days) AND date_add(:end_date, :padding_days)
GROUP BY tracking_number

-- stage: pooled_predictions
-- A package counts once for each of its n predictions.
SELECT tracking_number, count(*) AS n, count(cost) AS n_priced,
    count(cost) FILTER (WHERE carrier = 'fedex') AS n_fedex,
    count(cost) FILTER (WHERE carrier = 'ontrac') AS n_ontrac,
    nullifzero(count_if(actual_weight IS NULL)) AS n_unweighed,
    sum(cost) AS cost, sum(base_cost) AS base_cost, sum(fuel_surch) AS fuel_surch,
    sum(residential_surch) AS residential_surch, sum(handling_surch) AS handling_surch,
    sum(bill_weight) AS bill_weight, sum(actual_weight) AS known_weight, sum(dim_weight) AS dim_weight,
    sum(ship_zone) AS zone_total, max(ship_zone) AS max_zone, sum(ship_volume) AS ship_volume,
    sum(oversize_flag) AS n_oversize, sum(handling_flag) AS n_handling
FROM {predictions}
WHERE ship_date BETWEEN date_sub(:start_date, :padding_days) AND date_add(:end_date, :padding_days)
GROUP BY tracking_number

-- stage: matched
SELECT /*+ MERGE(pooled, billed) */
    pooled.*, first_line.order_id, first_line.carrier, item_count * n AS units,
    first_line.planned_weight * n_unweighed AS planned_weight,
    coalesce(known_weight + planned_weight, known_weight, planned_weight) AS actual_weight,
    CASE first_line.carrier WHEN 'fedex' THEN fedex WHEN 'ontrac' THEN ontrac WHEN 'usps' THEN usps END AS invoice,
    invoice.cost IS NOT NULL AS invoiced
FROM {packages}
JOIN {pooled_predictions} AS pooled USING (tracking_number)
LEFT JOIN {main_lines} AS billed USING (tracking_number)

-- stage: order_totals
SELECT order_id,
    sum(invoice.cost * n) AS cpo,
    sum(cost) AS cpo_predicted,
    try_divide(sum(invoice.cost * n), sum(if(invoiced, n, 0))) AS cpp,
    try_divide(sum(cost), sum(n_priced)) AS cpp_predicted,
    sum(zeroifnull(if(invoiced, invoice.base_cost * n, base_cost))) AS base_cost,
    sum(zeroifnull(if(invoiced, invoice.fuel_surch * n, fuel_surch))) AS fuel_surch,
    sum(zeroifnull(if(invoiced, invoice.residential_surch * n, residential_surch))) AS residential_surch,
    sum(zeroifnull(if(invoiced, invoice.handling_surch * n, handling_surch))) AS handling_surch,
    sum(if(invoiced, n, 0)) AS num_shipments_order,
    sum(n_priced) AS num_shipments_order_pred,
    sum(if(invoiced AND carrier = 'fedex', n, 0)) AS num_shipments_order_fedex,
    sum(if(invoiced AND carrier = 'ontrac', n, 0)) AS num_shipments_order_ontrac,
    sum(n_fedex) AS num_shipments_order_pred_fedex,
    sum(n_ontrac) AS num_shipments_order_pred_ontrac,
    sum(if(invoiced, invoice.bill_weight * n, 0)) AS ship_weight,
    sum(bill_weight) AS ship_weight_predicted,
    sum(if(invoiced, if(carrier = 'fedex', invoice.actual_weight * n, actual_weight), 0)) AS actual_weight,
    sum(actual_weight) AS actual_weight_pred,
    sum(if(invoiced, if(carrier = 'usps', dim_weight, invoice.dim_weight * n), 0)) AS dim_weight,
    sum(dim_weight) AS dim_weight_pred,
    max(if(invoiced, max_zone, 0)) AS max_ship_zone,
    max(max_zone) AS max_ship_zone_exp,
    sum(if(invoiced, zone_total, 0)) / sum(n) AS avg_ship_zone,
    sum(zone_total) / sum(n) AS avg_ship_zone_exp,
    sum(if(invoiced, units, 0)) AS upo,
    sum(units) AS upo_pred,
    sum(if(invoice.base_cost IS NULL, n, 0)) AS num_null_invoice,
    sum(ship_volume) AS ship_volume,
    if(sum(n_oversize) >= :min_flagged_packages, 1, 0) AS oversize_flag,
    if(sum(n_handling) >= :min_flagged_packages, 1, 0) AS handling_flag
FROM {matched}
GROUP BY order_id

-- stage: order_shipping_costs
SELECT /*+ MERGE(totals) */ *
FROM {last_batches}
JOIN {order_totals} AS totals USING (order_id)
