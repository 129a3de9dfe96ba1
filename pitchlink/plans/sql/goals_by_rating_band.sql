SELECT CAST(floor(finishing / 10) * 10 AS INTEGER) AS band, count(*) AS n_rows,
       quantile_cont(sum_goals, 0.5) AS median_goals, sum(sum_goals) / sum(num_of_games) AS goals_per_game
FROM summary WHERE finishing IS NOT NULL GROUP BY 1
