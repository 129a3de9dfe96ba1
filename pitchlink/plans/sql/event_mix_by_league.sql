SELECT c.league, c.event_type, k.label, c.n AS n_events, c.n / sum(c.n) OVER (PARTITION BY c.league) AS share
FROM (SELECT league, event_type, count(*) AS n FROM counted_events GROUP BY league, event_type) c
LEFT JOIN (SELECT DISTINCT code, label FROM event_codes WHERE field = 'event_type') k ON k.code = c.event_type
