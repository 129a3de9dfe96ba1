SELECT l.player, l.id, r.club AS roster_club, e.event_team, count(*) AS n_events
FROM final_links l JOIN prepared_roster r ON r.id = l.id JOIN prepared_events e ON e.player = l.player
WHERE e.event_team IS NOT NULL AND (r.club IS NULL OR e.event_team <> r.club)
GROUP BY l.player, l.id, r.club, e.event_team
