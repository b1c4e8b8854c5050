SELECT player_name, season, gp, pts, reb, ast
FROM player_seasons WHERE season BETWEEN 1996 AND 2022
