SELECT date_trunc('hour', ingested_at) AS window_start, event_team, CAST(sum(is_goal) AS BIGINT) AS goals,
       count(*) AS n_events
FROM match_events GROUP BY 1, 2
