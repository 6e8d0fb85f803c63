-- needs: priced_predictions
WITH scan AS (
    SELECT carrier, cutover_date,
        count(*) FILTER (ship_date - cutover_date BETWEEN 0 AND 3) AS n_treated,
        count(*) FILTER (cutover_date - ship_date BETWEEN 6 AND 9) AS n_control,
        avg(cost) FILTER (ship_date - cutover_date BETWEEN 0 AND 3)
            - avg(cost) FILTER (cutover_date - ship_date BETWEEN 6 AND 9) AS difference
    FROM (SELECT DISTINCT carrier, ship_date AS cutover_date FROM priced_predictions)
    JOIN priced_predictions USING (carrier)
    GROUP BY ALL
)
SELECT *, if(difference IS NULL, NULL, rank() OVER (PARTITION BY carrier ORDER BY round(difference, 6) NULLS LAST))
    AS saving_rank
FROM scan
