SELECT CAST(floor(sum_goals / 5) * 5 AS BIGINT) AS bin_start, count(*) AS n FROM summary WHERE sum_goals > 10 AND height = '6''5' GROUP BY 1 ORDER BY 1
