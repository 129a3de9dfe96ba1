SELECT player, min(ingested_at) AS first_seen, count(*) AS n_events FROM match_events
WHERE player IS NOT NULL AND player NOT IN (SELECT player FROM cascade) GROUP BY player
