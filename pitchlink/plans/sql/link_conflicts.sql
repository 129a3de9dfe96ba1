SELECT 'player' AS side, player AS value, count(*) AS n_links, list_sort(list(DISTINCT round)) AS rounds
FROM cascade GROUP BY player HAVING count(*) > 1
UNION ALL
SELECT 'id', CAST(id AS VARCHAR), count(*), list_sort(list(DISTINCT round)) FROM cascade GROUP BY id HAVING count(*) > 1
