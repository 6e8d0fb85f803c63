-- needs: stratum_crossfit_scores, order_facts, zip_regions
SELECT metric, coalesce(region, 'unknown') AS region,
    count(*) FILTER (treated = 1) AS n_treated, count(*) FILTER (treated = 0) AS n_control,
    avg(y) FILTER (treated = 1) - avg(y) FILTER (treated = 0) AS raw_difference,
    avg(score) AS estimate, stddev_pop(score) / sqrt(count(*)) AS std_error
FROM stratum_crossfit_scores
JOIN order_facts USING (period, order_id)
LEFT JOIN zip_regions USING (zipcode)
WHERE score IS NOT NULL
GROUP BY ALL
