SELECT event_team, season, CAST(sum(is_goal) AS BIGINT) AS goals, count(DISTINCT id_odsp) AS n_games,
       sum(is_goal) / count(DISTINCT id_odsp) AS goals_per_game
FROM counted_events GROUP BY event_team, season
