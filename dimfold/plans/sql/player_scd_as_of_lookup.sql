WITH firsts AS (SELECT player_name, min(season) AS first FROM player_seasons GROUP BY 1),
spine AS (
  SELECT player_name, CAST(unnest(generate_series(greatest(first, 1996), 2022)) AS INTEGER) AS season
  FROM firsts WHERE first <= 2022),
marked AS (
  SELECT s.player_name, s.season,
         max(CASE WHEN p.player_name IS NOT NULL THEN s.season END)
           OVER (PARTITION BY s.player_name ORDER BY s.season ROWS UNBOUNDED PRECEDING) AS last_played
  FROM spine s LEFT JOIN player_seasons p USING (player_name, season)),
snap AS (
  SELECT m.player_name, m.season,
         CASE WHEN p.pts > 20 THEN 'star' WHEN p.pts > 15 THEN 'good'
              WHEN p.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
         (m.last_played = m.season) AS is_active
  FROM marked m JOIN player_seasons p ON p.player_name = m.player_name AND p.season = m.last_played)
SELECT player_name, scoring_class, is_active FROM snap WHERE season = 2005
