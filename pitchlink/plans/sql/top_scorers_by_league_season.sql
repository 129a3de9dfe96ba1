SELECT league, season, player, goals, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT league, season, player, CAST(sum(is_goal) AS BIGINT) AS goals,
           rank() OVER (PARTITION BY league, season ORDER BY sum(is_goal) DESC) AS rnk
    FROM counted_events WHERE player IS NOT NULL
    GROUP BY league, season, player HAVING sum(is_goal) > 0) t
WHERE rnk <= 10
