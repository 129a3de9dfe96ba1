, verdicts AS (
    SELECT player, id, is_match FROM link_labels
    QUALIFY row_number() OVER (PARTITION BY player, id ORDER BY reviewed_at DESC, label_id DESC) = 1
),
judged AS (SELECT c.round, v.is_match FROM cascade c LEFT JOIN verdicts v ON v.player = c.player AND v.id = c.id)
SELECT r.round,
       count(*) FILTER (j.round = r.round) AS n_links,
       count(j.is_match) FILTER (j.round = r.round) AS n_reviewed,
       count(*) FILTER (j.round = r.round AND j.is_match = 1) AS n_true,
       count(*) FILTER (j.round = r.round AND j.is_match = 1) / nullif(count(j.is_match) FILTER (j.round = r.round), 0) AS precision,
       count(*) FILTER (j.is_match = 1) / nullif((SELECT count(*) FROM verdicts WHERE is_match = 1), 0) AS recall
FROM (VALUES (1), (2), (3), (4)) r(round) LEFT JOIN judged j ON j.round <= r.round
GROUP BY r.round
