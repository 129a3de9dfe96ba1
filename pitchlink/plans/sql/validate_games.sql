SELECT id_odsp, date, reason FROM (
    SELECT *, CASE WHEN id_odsp IS NULL THEN 'null_id'
                   WHEN id_odsp IN (SELECT id_odsp FROM unique_games WHERE id_odsp IS NOT NULL
                                    GROUP BY id_odsp HAVING count(*) > 1) THEN 'conflicting_id'
                   WHEN date IS NULL THEN 'null_date' END AS reason
    FROM unique_games) t
WHERE reason IS NOT NULL
