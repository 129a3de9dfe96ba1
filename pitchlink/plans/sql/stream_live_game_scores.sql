SELECT id_odsp, side, count(*) FILTER (WHERE is_goal = 1) AS goals FROM latest_events GROUP BY id_odsp, side
