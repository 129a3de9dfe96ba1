SELECT player, sum_goals, max_date FROM unmatched ORDER BY max_date DESC NULLS LAST, sum_goals DESC NULLS LAST
