-- needs: event_chains
SELECT seed AS event_name, count(DISTINCT change_events.event_name) AS n_events,
    min(valid_from)::DATE - 7 AS start_date,
    least(if(max(valid_to) = TIMESTAMP '2099-12-31', max(valid_from)::DATE + 7, max(valid_to)::DATE), DATE '2023-09-25')
        AS end_date
FROM event_chains
JOIN change_events ON list_contains(members, event_name)
GROUP BY seed
