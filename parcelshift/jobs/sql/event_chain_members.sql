-- needs: event_chains
SELECT DISTINCT seed AS event_name, member.event_name AS member_name, valid_from, valid_to,
    seed = member.event_name AS is_seed
FROM event_chains
JOIN change_events AS member ON list_contains(members, member.event_name)
