SELECT r.round, coalesce(c.n_links, 0) AS n_links, coalesce(c.n_players, 0) AS n_players, coalesce(c.n_ids, 0) AS n_ids
FROM (VALUES (1), (2), (3), (4)) r(round)
LEFT JOIN (SELECT round, count(*) AS n_links, count(DISTINCT player) AS n_players, count(DISTINCT id) AS n_ids
           FROM cascade GROUP BY round) c ON c.round = r.round
