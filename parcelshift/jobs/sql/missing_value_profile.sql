-- needs: labelled_orders, complete_orders
WITH present AS (
    SELECT * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM labelled_orders) ON COLUMNS(*) INTO NAME column_name VALUE n)
    UNION ALL
    SELECT '*', count(*) FROM complete_orders
)
SELECT column_name, n_rows, n_rows - n AS n_missing, n_missing / nullif(n_rows, 0) AS missing_share
FROM (SELECT *, (SELECT count(*) FROM labelled_orders) AS n_rows FROM present)
