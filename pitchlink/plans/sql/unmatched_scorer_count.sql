SELECT count(DISTINCT player) AS num_of_players FROM unmatched WHERE player IS NOT NULL AND sum_goals > 0
