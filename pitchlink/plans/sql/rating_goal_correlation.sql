SELECT r.rating, coalesce(c.n, 0) AS n, c.corr_goals, c.corr_rate
FROM (VALUES ('crossing'), ('finishing'), ('headingaccuracy'), ('shortpassing'), ('volleys'), ('dribbling'), ('curve'), ('fkaccuracy'), ('longpassing'), ('ballcontrol'), ('acceleration'), ('sprintspeed'), ('agility'), ('reactions'), ('balance'), ('shotpower'), ('jumping'), ('stamina'), ('strength'), ('longshots'), ('aggression'), ('interceptions'), ('positioning'), ('vision'), ('penalties'), ('composure'), ('marking'), ('standingtackle'), ('slidingtackle'), ('gkdiving'), ('gkhandling'), ('gkkicking'), ('gkpositioning'), ('gkreflexes')) r(rating)
LEFT JOIN (
    SELECT rating, count(*) AS n,
           CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(sum_goals) > 0 THEN corr(x, sum_goals) END AS corr_goals,
           CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(sum_goals / num_of_games) > 0
                THEN corr(x, sum_goals / num_of_games) END AS corr_rate
    FROM (UNPIVOT (SELECT sum_goals, num_of_games, crossing, finishing, headingaccuracy, shortpassing, volleys, dribbling, curve, fkaccuracy, longpassing, ballcontrol, acceleration, sprintspeed, agility, reactions, balance, shotpower, jumping, stamina, strength, longshots, aggression, interceptions, positioning, vision, penalties, composure, marking, standingtackle, slidingtackle, gkdiving, gkhandling, gkkicking, gkpositioning, gkreflexes FROM summary) ON crossing, finishing, headingaccuracy, shortpassing, volleys, dribbling, curve, fkaccuracy, longpassing, ballcontrol, acceleration, sprintspeed, agility, reactions, balance, shotpower, jumping, stamina, strength, longshots, aggression, interceptions, positioning, vision, penalties, composure, marking, standingtackle, slidingtackle, gkdiving, gkhandling, gkkicking, gkpositioning, gkreflexes INTO NAME rating VALUE x) u
    GROUP BY rating) c ON c.rating = r.rating
