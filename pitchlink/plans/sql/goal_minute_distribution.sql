SELECT CAST(floor(time / 15) * 15 AS INTEGER) AS bin_start, count(*) AS goals FROM match_events
WHERE is_goal = 1 AND time IS NOT NULL GROUP BY 1 ORDER BY 1
