, sides AS (
    SELECT league, season, date, ht AS team, fthg AS own, ftag AS other FROM unique_games
    UNION ALL SELECT league, season, date, "at", ftag, fthg FROM unique_games
),
standings AS (
    SELECT d.league, d.season, d.date, t.team,
           count(s.own) AS played,
           count(*) FILTER (s.own > s.other) AS won,
           count(*) FILTER (s.own = s.other) AS drawn,
           count(*) FILTER (s.own < s.other) AS lost,
           CAST(coalesce(sum(s.own), 0) AS BIGINT) AS goals_for,
           CAST(coalesce(sum(s.other), 0) AS BIGINT) AS goals_against
    FROM (SELECT DISTINCT league, season, date FROM sides) d
    JOIN (SELECT DISTINCT league, season, team FROM sides) t ON t.league = d.league AND t.season = d.season
    LEFT JOIN sides s ON s.league = d.league AND s.season = d.season AND s.team = t.team AND s.date <= d.date
    GROUP BY ALL
),
pointed AS (SELECT *, 3 * won + drawn AS points, goals_for - goals_against AS difference FROM standings)
SELECT league, season, date, team,
       (SELECT 1 + count(*) FROM pointed o
        WHERE o.league = p.league AND o.season = p.season AND o.date = p.date
          AND (o.points, o.difference, o.goals_for) > (p.points, p.difference, p.goals_for)) AS position,
       played, won, drawn, lost, goals_for, goals_against, points
FROM pointed p
