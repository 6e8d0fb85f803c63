-- needs: model_table
SELECT batch_date, treated, count(*) AS n_orders, num_orders_day, avg(cpo) AS mean_cpo, avg(cpp) AS mean_cpp
FROM model_table
GROUP BY ALL
