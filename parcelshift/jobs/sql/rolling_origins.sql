-- needs: local_items
WITH calendar AS (
    SELECT list(DISTINCT batch_date ORDER BY batch_date) AS dates FROM local_items
), origins AS (
    SELECT origin::INT AS origin, dates[origin] AS train_end, dates[origin + 1] AS test_start,
        dates[origin + 7] AS test_end
    FROM (SELECT dates, unnest(range(21, len(dates) - 6)) AS origin FROM calendar)
), demand AS (
    SELECT partnumber, batch_date, count(DISTINCT order_id) AS y FROM local_items GROUP BY ALL
)
SELECT partnumber, origin, train_end, test_start, test_end,
    sum(if(batch_date <= train_end, y, 0))::BIGINT AS train_total,
    sum(if(batch_date BETWEEN test_start AND test_end, y, 0))::BIGINT AS test_total
FROM (SELECT *, unnest((SELECT list(origins) FROM origins), recursive := true) FROM demand)
GROUP BY ALL
