, by_game AS (
    SELECT player, id, id_odsp, max(date) AS date, sum(is_goal) AS goals FROM (
        SELECT c.player, l.id, c.id_odsp, c.date, c.is_goal FROM counted_events c JOIN final_links l ON c.player = l.player
        UNION ALL
        SELECT c.player, l.id, c.id_odsp, c.date, c.is_goal
        FROM counted_events c JOIN round2 l ON c.player = l.player AND c.event_team = l.club
    ) GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player, id ORDER BY date, id_odsp) AS n FROM by_game
),
-- Games with a goal keep a constant distance to their own numbering as long as none is missing.
runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY player, id ORDER BY n) AS run FROM numbered WHERE goals > 0
),
series AS (
    SELECT player, id, arg_min(id_odsp, n) AS first_game, arg_max(id_odsp, n) AS last_game,
           min(date) AS first_date, max(date) AS last_date, count(*) AS n_games, CAST(sum(goals) AS BIGINT) AS goals
    FROM runs GROUP BY player, id, run
)
SELECT * FROM series s WHERE n_games = (SELECT max(n_games) FROM series t WHERE t.player = s.player AND t.id = s.id)
