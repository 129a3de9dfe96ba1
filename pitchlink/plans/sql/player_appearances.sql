, named AS (
    SELECT DISTINCT id_odsp, unnest([player, player2, player_in, player_out]) AS player FROM latest_events
),
spans AS (
    SELECT n.id_odsp, n.player,
           least(90, coalesce((SELECT min(time) FROM latest_events e WHERE e.id_odsp = n.id_odsp AND e.player_in = n.player), 0)) AS from_minute,
           least(90, coalesce((SELECT max(time) FROM latest_events e WHERE e.id_odsp = n.id_odsp
               AND (e.player_out = n.player OR (e.player = n.player AND e.event_type IN (5, 6)))), 90)) AS to_minute,
           (SELECT count(*) FROM latest_events e WHERE e.id_odsp = n.id_odsp AND e.player = n.player AND e.is_goal = 1) AS goals
    FROM named n WHERE n.player IS NOT NULL
)
SELECT id_odsp, player, from_minute, to_minute, greatest(to_minute - from_minute, 0) AS minutes, goals FROM spans
