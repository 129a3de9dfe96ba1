SELECT position, count(*) AS n_rows, sum(sum_goals) / sum(num_of_games) AS goals_per_game
FROM summary WHERE num_of_games > 10 GROUP BY position
