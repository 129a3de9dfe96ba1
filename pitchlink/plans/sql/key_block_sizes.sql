SELECT kind, key_name, key_team, CAST(sum(np) AS BIGINT) AS n_players, CAST(sum(ni) AS BIGINT) AS n_ids FROM (
    SELECT 'exact' AS kind, player AS key_name, NULL::VARCHAR AS key_team, count(DISTINCT player) AS np, 0 AS ni FROM event_keys GROUP BY player
    UNION ALL SELECT 'exact', name, NULL, 0, count(DISTINCT id) FROM prepared_roster WHERE name IS NOT NULL GROUP BY name
    UNION ALL SELECT 'initial_club', name, event_team, count(DISTINCT player), 0 FROM event_keys
              WHERE name IS NOT NULL AND event_team IS NOT NULL GROUP BY name, event_team
    UNION ALL SELECT 'initial_club', name, club, 0, count(DISTINCT id) FROM prepared_roster
              WHERE name IS NOT NULL AND club IS NOT NULL GROUP BY name, club
    UNION ALL SELECT 'initial', name, NULL, count(DISTINCT player), 0 FROM event_keys WHERE name IS NOT NULL GROUP BY name
    UNION ALL SELECT 'initial', name, NULL, 0, count(DISTINCT id) FROM prepared_roster WHERE name IS NOT NULL GROUP BY name
    UNION ALL SELECT 'surname', last_name, NULL, count(DISTINCT player), 0 FROM event_keys WHERE last_name IS NOT NULL GROUP BY last_name
    UNION ALL SELECT 'surname', last_name, NULL, 0, count(DISTINCT id) FROM prepared_roster WHERE last_name IS NOT NULL GROUP BY last_name
) t GROUP BY kind, key_name, key_team
