, shots AS (
    SELECT id_event, id_odsp, side, is_goal = 1 AS goal, sort_order FROM latest_events WHERE event_type = 1
),
before AS (
    SELECT s.id_event, s.goal,
           CASE WHEN e.side = s.side THEN '+' ELSE '-' END || e.event_type AS step,
           row_number() OVER (PARTITION BY s.id_event ORDER BY e.sort_order DESC, e.id_event DESC) AS back
    FROM shots s JOIN latest_events e
      ON e.id_odsp = s.id_odsp AND (e.sort_order, e.id_event) < (s.sort_order, s.id_event)
    QUALIFY back <= 5
),
patterns AS (
    SELECT id_event, goal, step AS pattern FROM before
    UNION SELECT a.id_event, a.goal, a.step || ' ' || b.step
    FROM before a JOIN before b ON a.id_event = b.id_event AND a.back > b.back
    UNION SELECT a.id_event, a.goal, a.step || ' ' || b.step || ' ' || c.step
    FROM before a JOIN before b ON a.id_event = b.id_event AND a.back > b.back
    JOIN before c ON b.id_event = c.id_event AND b.back > c.back
),
totals AS (
    SELECT count(*) FILTER (goal) AS goals, count(*) FILTER (NOT goal) AS misses FROM shots
),
counted AS (
    SELECT pattern, count(*) FILTER (goal) AS n_goals, count(*) FILTER (NOT goal) AS n_misses FROM patterns GROUP BY pattern
)
SELECT pattern, n_goals, n_misses,
       CASE WHEN n_misses > 0 THEN (n_goals / goals) / (n_misses / misses) END AS lift
FROM counted, totals
WHERE goals > 0 AND misses > 0
  AND 100 * (n_goals + n_misses) >= goals + misses AND n_goals * misses > n_misses * goals
