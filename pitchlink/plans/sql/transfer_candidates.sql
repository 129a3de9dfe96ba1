, snapshot_clubs AS (
    SELECT DISTINCT id, season,
           replace(replace(replace(club, 'Utd', 'United'), 'FC ', ''), 'Bayern München', 'Bayern Munich') AS club
    FROM roster_snapshots
),
played AS (
    SELECT player, event_team, id_odsp, date, season FROM counted_events
    WHERE player IS NOT NULL AND event_type <> 2
),
comparable AS (
    SELECT event_team AS name FROM played INTERSECT SELECT club FROM snapshot_clubs WHERE club IS NOT NULL
),
teams AS (
    SELECT DISTINCT l.player, l.id, p.event_team,
           EXISTS (SELECT 1 FROM snapshot_clubs s, played q
                   WHERE s.id = l.id AND s.club IN (SELECT name FROM comparable) AND s.club <> p.event_team
                     AND q.player = l.player AND q.event_team = p.event_team AND q.season > s.season) AS later_team,
           EXISTS (SELECT 1 FROM snapshot_clubs s WHERE s.id = l.id AND s.club = p.event_team) AS on_roster
    FROM cascade l JOIN played p ON p.player = l.player
    WHERE p.event_team IN (SELECT name FROM comparable)
)
SELECT t.player, t.id, t.event_team, min(p.date) AS first_game, max(p.date) AS last_game,
       count(DISTINCT p.id_odsp) AS n_games, t.later_team, t.on_roster
FROM teams t JOIN played p ON p.player = t.player AND p.event_team = t.event_team
WHERE EXISTS (SELECT 1 FROM teams o WHERE o.player = t.player AND o.id = t.id AND o.later_team)
GROUP BY t.player, t.id, t.event_team, t.later_team, t.on_roster
