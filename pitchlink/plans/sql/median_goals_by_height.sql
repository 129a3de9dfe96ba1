SELECT height, quantile_cont(sum_goals, 0.5) AS median_goals FROM summary WHERE sum_goals > 10 GROUP BY height ORDER BY height NULLS FIRST
