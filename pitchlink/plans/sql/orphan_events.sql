SELECT id_odsp, count(*) AS n_rows, CAST(sum(is_goal) AS BIGINT) AS n_goals FROM match_events
WHERE id_odsp IS NULL OR id_odsp NOT IN (SELECT id_odsp FROM games) GROUP BY id_odsp
