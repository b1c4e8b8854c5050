WITH h AS (SELECT * FROM player_seasons WHERE season BETWEEN 1996 AND 2022),
ends AS (SELECT player_name, min(season) AS lo, max(season) AS hi FROM h GROUP BY 1)
SELECT e.player_name, f.pts AS first_pts, l.pts AS latest_pts,
       CASE WHEN f.pts IS NULL OR l.pts IS NULL THEN NULL
            WHEN f.pts = 0 THEN 1.0
            ELSE CAST(l.pts AS DOUBLE) / CAST(f.pts AS DOUBLE) END AS improvement
FROM ends e
JOIN h f ON f.player_name = e.player_name AND f.season = e.lo
JOIN h l ON l.player_name = e.player_name AND l.season = e.hi
