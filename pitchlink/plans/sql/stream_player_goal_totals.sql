SELECT player, count(*) AS n_events, CAST(sum(is_goal) AS BIGINT) AS goals, max(ingested_at) AS last_ingested_at
FROM match_events GROUP BY player
