SELECT id, name, club, reason FROM (
    SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                   WHEN id IN (SELECT id FROM roster WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) THEN 'repeated_id'
                   WHEN name IS NULL THEN 'null_name' END AS reason
    FROM roster) t
WHERE reason IS NOT NULL
