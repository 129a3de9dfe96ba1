SELECT player, id, season, CAST(sum(is_goal) AS BIGINT) AS sum_goals, count(DISTINCT id_odsp) AS num_of_games FROM (
    SELECT c.player, l.id, c.season, c.is_goal, c.id_odsp FROM counted_events c JOIN final_links l ON c.player = l.player
    UNION ALL
    SELECT c.player, l.id, c.season, c.is_goal, c.id_odsp FROM counted_events c
    JOIN round2 l ON c.player = l.player AND c.event_team = l.club) t
GROUP BY player, id, season
