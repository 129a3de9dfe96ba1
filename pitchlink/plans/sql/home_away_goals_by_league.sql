SELECT league, count(*) AS n_games, CAST(sum(fthg) AS BIGINT) AS home_goals, CAST(sum(ftag) AS BIGINT) AS away_goals,
       avg(CAST(fthg > ftag AS DOUBLE)) AS home_win_share
FROM unique_games GROUP BY league
