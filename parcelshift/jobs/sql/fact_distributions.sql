-- needs: order_facts
SELECT column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('percent_inv_lzfc'), ('tcpo'), ('tcpp')) AS t(column_name)
LEFT JOIN (UNPIVOT order_facts ON percent_inv_lzfc, tcpo, tcpp INTO NAME column_name VALUE x) USING (column_name)
GROUP BY column_name
