SELECT * EXCLUDE (n1) FROM prepared_roster WHERE id NOT IN (SELECT id FROM summary)
