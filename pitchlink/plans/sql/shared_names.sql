, own_events AS (
    SELECT * FROM counted_events WHERE player IS NOT NULL AND event_type <> 2
),
spells AS (
    SELECT player, event_team AS team, season, min(date) AS first, max(date) AS last FROM own_events GROUP BY ALL
),
-- The number of teams can only rise on a day on which a spell begins.
days AS (
    SELECT b.player, b.first AS day, count(DISTINCT s.team) AS people
    FROM spells b JOIN spells s ON s.player = b.player AND b.first BETWEEN s.first AND s.last
    GROUP BY ALL
)
SELECT player, max(people) AS n_people,
       (SELECT min(day) FROM days o WHERE o.player = d.player AND o.people = max(d.people)) AS first_day,
       (SELECT count(DISTINCT event_team) FROM own_events e WHERE e.player = d.player) AS n_teams,
       (SELECT CAST(sum(is_goal) AS BIGINT) FROM own_events e WHERE e.player = d.player) AS goals,
       (SELECT count(DISTINCT id) FROM cascade c WHERE c.player = d.player) AS n_ids
FROM days d GROUP BY player HAVING max(people) > 1
