SELECT event_team, date, CAST(sum(is_goal) AS BIGINT) AS goals, count(*) AS n_events
FROM counted_events GROUP BY event_team, date
