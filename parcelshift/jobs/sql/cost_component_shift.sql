-- needs: model_table
WITH parts AS (
    SELECT treated, base_cost, fuel_surch, residential_surch, handling_surch,
        1.3::DOUBLE * num_shipments_order AS packaging,
        cpo - (base_cost + fuel_surch + residential_surch + handling_surch + packaging) AS other
    FROM model_table
)
SELECT component, avg(amount) FILTER (treated = 1) AS mean_treated, avg(amount) FILTER (treated = 0) AS mean_control,
    mean_treated - mean_control AS difference
FROM unnest(['base_cost', 'fuel_surch', 'residential_surch', 'handling_surch', 'packaging', 'other']) AS t(component)
LEFT JOIN (UNPIVOT parts ON COLUMNS(* EXCLUDE (treated)) INTO NAME component VALUE amount) USING (component)
GROUP BY component
