SELECT e.player, r.id, bool_or(e.player = r.name) AS exact, bool_or(e.name = r.name) AS initial,
       bool_or(e.last_name = r.last_name) AS surname, coalesce(bool_or(e.event_team = r.club), false) AS same_team
FROM event_keys e JOIN prepared_roster r ON e.player = r.name OR e.name = r.name OR e.last_name = r.last_name
GROUP BY e.player, r.id
