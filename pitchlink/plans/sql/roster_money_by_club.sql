SELECT r.club, count(*) AS n_players,
       CAST(sum(r.value_eur) AS BIGINT) AS total_value_eur,
       CAST(sum(r.wage_eur) AS BIGINT) AS total_wage_eur,
       count(g.goals) AS linked_players,
       CAST(coalesce(sum(g.goals), 0) AS BIGINT) AS summary_goals,
       CASE WHEN coalesce(sum(g.goals), 0) = 0 THEN NULL
            ELSE CAST(sum(r.value_eur) AS DOUBLE) / sum(g.goals) END AS value_per_goal
FROM (
    SELECT id, club,
           CAST(round(TRY_CAST(regexp_extract(value, '^€([0-9]+(\.[0-9]+)?)([MK]?)$', 1) AS DECIMAL(20,6))
                * CASE regexp_extract(value, '^€([0-9]+(\.[0-9]+)?)([MK]?)$', 3) WHEN 'M' THEN 1000000 WHEN 'K' THEN 1000 ELSE 1 END) AS BIGINT) AS value_eur,
           CAST(round(TRY_CAST(regexp_extract(wage, '^€([0-9]+(\.[0-9]+)?)([MK]?)$', 1) AS DECIMAL(20,6))
                * CASE regexp_extract(wage, '^€([0-9]+(\.[0-9]+)?)([MK]?)$', 3) WHEN 'M' THEN 1000000 WHEN 'K' THEN 1000 ELSE 1 END) AS BIGINT) AS wage_eur
    FROM prepared_roster
) r
LEFT JOIN (SELECT id, sum(sum_goals) AS goals FROM summary GROUP BY id) g ON r.id = g.id
GROUP BY r.club
