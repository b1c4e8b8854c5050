WITH firsts AS (SELECT player_name, min(season) AS first FROM player_seasons GROUP BY 1),
spine AS (
  SELECT player_name, CAST(unnest(generate_series(greatest(first, 1996), 2022)) AS INTEGER) AS season
  FROM firsts WHERE first <= 2022)
SELECT s.player_name, s.season, (p.player_name IS NOT NULL) AS played
FROM spine s LEFT JOIN player_seasons p USING (player_name, season)
