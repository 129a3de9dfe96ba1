SELECT count(DISTINCT id) AS num_of_players FROM prepared_roster WHERE id NOT IN (SELECT id FROM summary)
