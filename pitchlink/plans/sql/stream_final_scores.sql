, arrivals AS (
    SELECT DISTINCT id_odsp, ingested_at FROM match_events
),
gaps AS (
    SELECT id_odsp, ingested_at, lead(ingested_at) OVER (PARTITION BY id_odsp ORDER BY ingested_at) AS next_at FROM arrivals
),
closed AS (
    SELECT id_odsp, min(ingested_at) + INTERVAL 6 HOURS AS closed_at FROM gaps
    WHERE next_at IS NULL OR next_at - ingested_at > INTERVAL 6 HOURS
    GROUP BY id_odsp
    HAVING closed_at < (SELECT max(ingested_at) FROM match_events)
),
final_rows AS (
    SELECT DISTINCT e.id_odsp, c.closed_at, e.id_event, e.side, e.is_goal, e.ingested_at
    FROM match_events e JOIN closed c ON c.id_odsp = e.id_odsp AND e.ingested_at <= c.closed_at
    QUALIFY dense_rank() OVER (PARTITION BY e.id_odsp, e.id_event ORDER BY e.ingested_at DESC) = 1
)
SELECT id_odsp, closed_at, count(*) FILTER (is_goal = 1 AND side = 1) AS home_goals,
       count(*) FILTER (is_goal = 1 AND side = 2) AS away_goals
FROM final_rows GROUP BY id_odsp, closed_at
