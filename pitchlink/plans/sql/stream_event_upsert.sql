SELECT * FROM latest_events
