SELECT player, id, sum_goals, num_of_games, max_date FROM career
