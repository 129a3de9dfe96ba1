SELECT player, sum_goals, num_of_games, sum_goals / num_of_games AS goals_per_game FROM summary WHERE num_of_games > 10 ORDER BY goals_per_game DESC
