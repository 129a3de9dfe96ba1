SELECT club, sum(sum_goals / num_of_games) AS goals_per_game FROM summary WHERE num_of_games > 10 GROUP BY club ORDER BY goals_per_game DESC
