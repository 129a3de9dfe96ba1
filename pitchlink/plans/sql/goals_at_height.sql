SELECT height, sum_goals FROM summary WHERE sum_goals > 10 AND height = '6''5'
