SELECT reason, count(DISTINCT player) AS n_players, CAST(sum(sum_goals) AS BIGINT) AS n_goals FROM (
    SELECT u.player, u.sum_goals,
           CASE WHEN u.player IN (SELECT player FROM cascade) THEN 'linked_without_games'
                WHEN u.player IN (SELECT e.player FROM event_keys e JOIN prepared_roster r
                                  ON e.player = r.name OR e.name = r.name OR e.last_name = r.last_name)
                THEN 'candidate_exists'
                ELSE 'no_candidate' END AS reason
    FROM unmatched u WHERE u.player IS NOT NULL) t
GROUP BY reason
