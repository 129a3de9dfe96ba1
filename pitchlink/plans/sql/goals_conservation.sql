SELECT e.g AS event_goals, s.g AS summary_goals, u.g AS unmatched_goals, e.g - s.g - u.g AS gap
FROM (SELECT CAST(coalesce(sum(is_goal), 0) AS BIGINT) AS g FROM counted_events) e,
     (SELECT CAST(coalesce(sum(sum_goals), 0) AS BIGINT) AS g FROM summary) s,
     (SELECT CAST(coalesce(sum(sum_goals), 0) AS BIGINT) AS g FROM unmatched) u
