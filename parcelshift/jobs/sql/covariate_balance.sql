-- needs: stratum_crossfit_scores, model_table
WITH weighted AS (
    SELECT treated, if(treated = 1, 1 / m, 1 / (1 - m)) AS weight, COLUMNS([
        'ship_weight_scaled', 'actual_weight_scaled', 'dim_weight_scaled', 'upo_scaled',
        'carrier_fedex', 'carrier_ontrac', 'singles',
        'num_shipments_order', 'num_shipments_order_fedex', 'num_shipments_order_ontrac', 'min_zone', 'num_lz_fc',
        'ship_complete_assort_lzfc', 'num_lz_fc_assort_shipcomplete', 'lz_fc_assort_all_fc', 'min_zone_has_inv',
        'min_zone_inv', 'ship_complete_inv_lzfc', 'num_lz_fc_inv_shipcomplete', 'lz_fc_inv_all_fc', 'percent_inv_lzfc'
    ])::DOUBLE
    FROM model_table
    JOIN stratum_crossfit_scores USING (period, order_id, treated)
    WHERE metric = 'cpo'
), arms AS (
    SELECT covariate, treated, avg(x) AS mean, var_pop(x) AS variance, sum(x * weight) / sum(weight) AS weighted_mean
    FROM (UNPIVOT weighted ON COLUMNS(* EXCLUDE (treated, weight)) INTO NAME covariate VALUE x)
    GROUP BY ALL
)
SELECT covariate, min(mean) FILTER (treated = 1) AS mean_treated, min(mean) FILTER (treated = 0) AS mean_control,
    (mean_treated - mean_control) / nullif(sqrt(avg(variance)), 0) AS std_difference,
    (min(weighted_mean) FILTER (treated = 1) - min(weighted_mean) FILTER (treated = 0)) / nullif(sqrt(avg(variance)), 0)
        AS weighted_std_difference
FROM (SELECT column_name AS covariate FROM (DESCRIBE SELECT * EXCLUDE (treated, weight) FROM weighted))
LEFT JOIN arms USING (covariate)
GROUP BY covariate
