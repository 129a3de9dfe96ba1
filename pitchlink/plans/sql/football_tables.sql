-- The football tables as DuckDB views: prepared inputs, the four linkage rounds and the summary.
-- Rounds are stated through candidate pairs and distinct counts rather than per-block
-- aggregates, so they check the Spark plan independently.
-- {FOLD_FROM} and {FOLD_TO} stand for the accent folding table.
prepared_roster AS (
    SELECT * REPLACE (
            replace(replace(replace(club, 'Utd', 'United'), 'FC ', ''), 'Bayern München', 'Bayern Munich') AS club,
            n1 AS name),
        lower(translate(substr(replace(replace(replace(n1, ' Jr', ''), '-', ''), 'ð', 'd'),
              instr(replace(replace(replace(n1, ' Jr', ''), '-', ''), 'ð', 'd'), ' ') + 1),
              '{FOLD_FROM}', '{FOLD_TO}')) AS last_name
    FROM (SELECT *, lower(translate(replace(replace(replace(name, ' Jr', ''), '-', ''), 'ð', 'd'),
                 '{FOLD_FROM}', '{FOLD_TO}')) AS n1 FROM roster) r0
),
prepared_events AS (
    SELECT * REPLACE (
            replace(replace(replace(event_team, 'Utd', 'United'), 'FC ', ''), 'Tottenham', 'Tottenham Hotspur') AS event_team),
        CASE WHEN instr(player, ' ') > 0
             THEN substr(player, 1, 1) || '.' || substr(player, instr(player, ' ')) ELSE player END AS name,
        substr(player, instr(player, ' ') + 1) AS last_name
    FROM match_events
),
unique_games AS (
    SELECT DISTINCT * FROM games
),
event_keys AS (
    SELECT DISTINCT player, name, last_name, event_team FROM prepared_events WHERE player IS NOT NULL
),
latest_events AS (
    SELECT * FROM match_events
    QUALIFY row_number() OVER (PARTITION BY id_event ORDER BY ingested_at DESC) = 1
),
event_players AS (
    SELECT DISTINCT player FROM prepared_events WHERE player IS NOT NULL
),
round1 AS (
    SELECT e.player, min(r.id) AS id, min(r.club) AS club
    FROM event_players e JOIN prepared_roster r ON r.name = e.player
    GROUP BY e.player
    HAVING count(DISTINCT r.id) = 1
),
pairs2 AS (
    SELECT DISTINCT e.player, r.id, r.club
    FROM prepared_events e JOIN prepared_roster r ON e.name = r.name AND e.event_team = r.club
    WHERE e.player IS NOT NULL
),
round2 AS (
    SELECT p.player, p.id, p.club FROM pairs2 p
    WHERE p.id NOT IN (SELECT id FROM round1)
      AND (SELECT count(DISTINCT q.player) FROM pairs2 q
           WHERE q.id = p.id AND q.player NOT IN (SELECT player FROM round1)) = 1
),
through2 AS (
    SELECT player, id FROM round1 UNION ALL SELECT player, id FROM round2
),
free3 AS (
    SELECT DISTINCT e.player, r.id, r.club
    FROM prepared_events e JOIN prepared_roster r ON e.name = r.name
    WHERE e.player IS NOT NULL
      AND e.player NOT IN (SELECT player FROM through2) AND r.id NOT IN (SELECT id FROM through2)
),
round3 AS (
    SELECT player, id, club FROM free3
    WHERE player IN (SELECT player FROM free3 GROUP BY player HAVING count(DISTINCT id) = 1)
      AND id IN (SELECT id FROM free3 GROUP BY id HAVING count(DISTINCT player) = 1)
),
through3 AS (
    SELECT player, id FROM through2 UNION ALL SELECT player, id FROM round3
),
free4 AS (
    SELECT DISTINCT e.player, r.id, r.club
    FROM prepared_events e JOIN prepared_roster r ON e.last_name = r.last_name
    WHERE e.player IS NOT NULL
      AND e.player NOT IN (SELECT player FROM through3) AND r.id NOT IN (SELECT id FROM through3)
),
round4 AS (
    SELECT player, id, club FROM free4
    WHERE player IN (SELECT player FROM free4 GROUP BY player HAVING count(DISTINCT id) = 1)
      AND id IN (SELECT id FROM free4 GROUP BY id HAVING count(DISTINCT player) = 1)
),
cascade AS (
    SELECT player, id, club, 1 AS round, false AS scoped FROM round1
    UNION ALL SELECT player, id, club, 2, true FROM round2
    UNION ALL SELECT player, id, club, 3, false FROM round3
    UNION ALL SELECT player, id, club, 4, false FROM round4
),
final_links AS (
    SELECT player, id FROM round1 UNION ALL SELECT player, id FROM round3
    UNION ALL SELECT player, id FROM round4
),
counted_events AS (
    SELECT e.*, g.date, g.season, g.league FROM prepared_events e JOIN unique_games g ON e.id_odsp = g.id_odsp
),
career AS (
    SELECT c.player, l.id, CAST(sum(c.is_goal) AS BIGINT) AS sum_goals,
           count(DISTINCT c.id_odsp) AS num_of_games, max(c.date) AS max_date
    FROM counted_events c JOIN final_links l ON c.player = l.player
    GROUP BY c.player, l.id
),
club_totals AS (
    SELECT c.player, l.id, CAST(sum(c.is_goal) AS BIGINT) AS sum_goals,
           count(DISTINCT c.id_odsp) AS num_of_games, max(c.date) AS max_date
    FROM counted_events c JOIN round2 l ON c.player = l.player AND c.event_team = l.club
    GROUP BY c.player, l.id
),
summary AS (
    SELECT t.player, t.id, r.club, r.height, r.value, r.wage, r.position, r.joined, r.weight,
           r.crossing, r.finishing, r.headingaccuracy, r.shortpassing, r.volleys, r.dribbling,
           r.curve, r.fkaccuracy, r.longpassing, r.ballcontrol, r.acceleration, r.sprintspeed,
           r.agility, r.reactions, r.balance, r.shotpower, r.jumping, r.stamina, r.strength,
           r.longshots, r.aggression, r.interceptions, r.positioning, r.vision, r.penalties,
           r.composure, r.marking, r.standingtackle, r.slidingtackle, r.gkdiving, r.gkhandling,
           r.gkkicking, r.gkpositioning, r.gkreflexes, t.sum_goals, t.num_of_games, t.max_date
    FROM (SELECT * FROM career UNION ALL SELECT * FROM club_totals) t
    JOIN prepared_roster r ON r.id = t.id
),
unmatched AS (
    SELECT c.player, CAST(sum(c.is_goal) AS BIGINT) AS sum_goals, max(c.date) AS max_date
    FROM counted_events c
    WHERE c.player IS NULL OR c.player NOT IN (SELECT player FROM summary)
    GROUP BY c.player
)
