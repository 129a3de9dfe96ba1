SELECT DISTINCT * FROM match_events
