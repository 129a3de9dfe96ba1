SELECT position, quantile_cont(sum_goals, 0.5) AS median_goals FROM summary WHERE sum_goals > 10 GROUP BY position ORDER BY median_goals DESC, position ASC NULLS LAST LIMIT 15
