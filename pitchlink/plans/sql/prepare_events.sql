SELECT * FROM prepared_events
