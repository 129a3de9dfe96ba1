SELECT r.age, count(*) AS n_rows, CAST(sum(s.sum_goals) AS BIGINT) AS sum_goals,
       CAST(sum(s.num_of_games) AS BIGINT) AS num_of_games, sum(s.sum_goals) / sum(s.num_of_games) AS goals_per_game
FROM summary s JOIN roster r ON r.id = s.id GROUP BY r.age
