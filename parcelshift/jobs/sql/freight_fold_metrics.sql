WITH lines AS (
    SELECT freight_amt AS y, bill_weight AS x,
        (('0x' || md5('0:' || shipment_tracking_number)[1:8])::BIGINT % 5)::INT AS fold
    FROM fedex_invoices
    WHERE shipment_tracking_number IS NOT NULL AND NOT isnan(freight_amt) AND NOT isnan(bill_weight)
), fitted AS (
    SELECT held_out AS fold, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM range(5) AS t(held_out)
    JOIN lines ON fold <> held_out
    GROUP BY held_out
    HAVING min(x) < max(x)
), folds AS (
    SELECT lines.fold, count(*) AS n_rows, intercept, slope, avg(pow(y - intercept - slope * x, 2)) AS mse,
        1 - mse / nullif(var_pop(y), 0) AS r2
    FROM lines
    LEFT JOIN fitted USING (fold)
    GROUP BY lines.fold, intercept, slope
)
SELECT *, avg(mse) OVER () AS mean_mse, avg(r2) OVER () AS mean_r2 FROM folds
