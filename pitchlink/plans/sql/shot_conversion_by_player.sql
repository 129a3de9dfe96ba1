SELECT player, count(*) AS attempts, CAST(sum(is_goal) AS BIGINT) AS goals, sum(is_goal) / count(*) AS conversion
FROM match_events WHERE event_type = 1 AND player IS NOT NULL GROUP BY player
