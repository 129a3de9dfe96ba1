SELECT player, id, position, sum_goals, num_of_games FROM summary WHERE position = 'LW' OR position = 'RW'
