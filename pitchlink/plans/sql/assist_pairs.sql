SELECT player2 AS assister, player AS scorer, count(*) AS goals FROM match_events
WHERE is_goal = 1 AND player IS NOT NULL AND player2 IS NOT NULL GROUP BY player2, player
