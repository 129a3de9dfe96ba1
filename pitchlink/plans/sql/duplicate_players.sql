SELECT player, count(*) AS c FROM summary GROUP BY player HAVING count(*) > 1 ORDER BY c DESC
