SELECT id, count(*) AS c FROM summary GROUP BY id HAVING count(*) > 1 ORDER BY c DESC
