SELECT e.id_event, e.id_odsp, g.date, e.ingested_at,
       CAST(date_diff('day', g.date, CAST(e.ingested_at AS DATE)) AS INTEGER) AS days_late
FROM match_events e JOIN unique_games g ON g.id_odsp = e.id_odsp
WHERE e.ingested_at >= CAST(g.date + INTERVAL 2 DAY AS TIMESTAMP)
