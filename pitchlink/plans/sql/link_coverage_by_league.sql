SELECT p.league, count(*) AS event_players, count(s.player) AS linked_players,
       count(s.player) / count(*) AS player_share,
       CAST(sum(p.goals) AS BIGINT) AS goals,
       CAST(coalesce(sum(CASE WHEN s.player IS NOT NULL THEN p.goals END), 0) AS BIGINT) AS linked_goals,
       CASE WHEN sum(p.goals) = 0 THEN NULL
            ELSE coalesce(sum(CASE WHEN s.player IS NOT NULL THEN p.goals END), 0) / sum(p.goals) END AS goal_share
FROM (SELECT league, player, sum(is_goal) AS goals FROM counted_events
      WHERE player IS NOT NULL GROUP BY league, player) p
LEFT JOIN (SELECT DISTINCT player FROM summary) s ON p.player = s.player
GROUP BY p.league
