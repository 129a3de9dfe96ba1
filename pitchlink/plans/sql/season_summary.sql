, snapshots AS (
    SELECT DISTINCT * REPLACE (
        lower(translate(replace(replace(replace(name, ' Jr', ''), '-', ''), 'ð', 'd'), '{FOLD_FROM}', '{FOLD_TO}')) AS name,
        replace(replace(replace(club, 'Utd', 'United'), 'FC ', ''), 'Bayern München', 'Bayern Munich') AS club)
    FROM roster_snapshots
),
own_events AS (
    SELECT * FROM counted_events WHERE player IS NOT NULL AND event_type <> 2
),
fits AS (
    SELECT DISTINCT e.player, r.id, r.season, r.club
    FROM own_events e JOIN snapshots r
      ON r.season = e.season AND r.club = e.event_team AND (r.name = e.player OR r.name = e.name)
)
SELECT f.player, f.id, f.season, f.club, r.position, r.value, r.wage, r.overall, r.potential,
       r.crossing, r.finishing, r.headingaccuracy, r.shortpassing, r.volleys, r.dribbling,
       r.curve, r.fkaccuracy, r.longpassing, r.ballcontrol, r.acceleration, r.sprintspeed,
       r.agility, r.reactions, r.balance, r.shotpower, r.jumping, r.stamina, r.strength,
       r.longshots, r.aggression, r.interceptions, r.positioning, r.vision, r.penalties,
       r.composure, r.marking, r.standingtackle, r.slidingtackle, r.gkdiving, r.gkhandling,
       r.gkkicking, r.gkpositioning, r.gkreflexes,
       (SELECT CAST(sum(is_goal) AS BIGINT) FROM own_events e
        WHERE e.player = f.player AND e.season = f.season AND e.event_team = f.club) AS sum_goals,
       (SELECT count(DISTINCT id_odsp) FROM own_events e
        WHERE e.player = f.player AND e.season = f.season AND e.event_team = f.club) AS num_of_games
FROM fits f JOIN snapshots r ON r.id = f.id AND r.season = f.season
WHERE NOT EXISTS (SELECT 1 FROM fits o WHERE o.player = f.player AND o.season = f.season AND o.club = f.club AND o.id <> f.id)
  AND NOT EXISTS (SELECT 1 FROM fits o WHERE o.id = f.id AND o.season = f.season AND o.player <> f.player)
