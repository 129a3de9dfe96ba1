SELECT r.preferred_foot, e.bodypart, k.label AS bodypart_label, count(*) AS goals
FROM match_events e JOIN final_links l ON e.player = l.player JOIN roster r ON r.id = l.id
LEFT JOIN (SELECT DISTINCT code, label FROM event_codes WHERE field = 'bodypart') k ON k.code = e.bodypart
WHERE e.is_goal = 1 GROUP BY r.preferred_foot, e.bodypart, k.label
