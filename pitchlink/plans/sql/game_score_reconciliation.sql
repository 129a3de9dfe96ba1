SELECT g.id_odsp, g.fthg, g.ftag, coalesce(l.h, 0) AS event_home_goals, coalesce(l.a, 0) AS event_away_goals
FROM unique_games g
LEFT JOIN (SELECT id_odsp, count(*) FILTER (WHERE side = 1 AND is_goal = 1) AS h,
                  count(*) FILTER (WHERE side = 2 AND is_goal = 1) AS a
           FROM latest_events GROUP BY id_odsp) l ON l.id_odsp = g.id_odsp
WHERE g.adv_stats AND (coalesce(l.h, 0) <> g.fthg OR coalesce(l.a, 0) <> g.ftag)
