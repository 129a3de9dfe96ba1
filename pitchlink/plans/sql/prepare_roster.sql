SELECT * EXCLUDE (n1) FROM (SELECT * FROM prepared_roster)
