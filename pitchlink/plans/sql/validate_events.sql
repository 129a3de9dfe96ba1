SELECT id_event, id_odsp, event_type, is_goal, reason FROM (
    SELECT *, CASE WHEN id_odsp IS NULL THEN 'null_game'
                   WHEN is_goal IS NULL OR is_goal NOT IN (0, 1) THEN 'bad_goal_flag'
                   WHEN event_type IS NULL OR event_type NOT IN (SELECT code FROM event_codes WHERE field = 'event_type')
                   THEN 'unknown_event_type' END AS reason
    FROM match_events) t
WHERE reason IS NOT NULL
