SELECT * FROM summary WHERE player IN (SELECT player FROM summary GROUP BY player HAVING count(*) > 1) ORDER BY player, id
