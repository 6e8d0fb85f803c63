-- needs: local_items
SELECT *, dayname(batch_date) AS dow,
    (dow = 'Monday')::INT AS monday_ind, (dow = 'Tuesday')::INT AS tuesday_ind,
    (dow = 'Wednesday')::INT AS wednesday_ind, (dow = 'Thursday')::INT AS thursday_ind,
    (dow = 'Friday')::INT AS friday_ind, (dow = 'Saturday')::INT AS saturday_ind,
    (dow = 'Sunday')::INT AS sunday_ind, friday_ind + saturday_ind + sunday_ind AS dow_weekend,
    count(*) OVER (PARTITION BY batch_date) AS num_orders_day
FROM (
    SELECT order_id, arg_max(batch_date, batch_dttm) AS batch_date, arg_max(batch_hour, batch_dttm) AS batch_hour
    FROM local_items
    GROUP BY order_id
)
