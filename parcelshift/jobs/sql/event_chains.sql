WITH RECURSIVE chains(seed, members) AS (
    SELECT DISTINCT event_name, [event_name] FROM change_events
    UNION
    SELECT seed, list_sort(list_distinct(members || list(near.event_name)))
    FROM (
        SELECT seed, members, min(valid_from) AS earliest, max(valid_from) AS latest
        FROM chains
        JOIN change_events ON list_contains(members, event_name)
        GROUP BY seed, members
    )
    JOIN change_events AS near
        ON least(abs(epoch(near.valid_from - earliest)), abs(epoch(near.valid_from - latest))) < 360 * 3600
    GROUP BY seed, members
)
SELECT * FROM chains
