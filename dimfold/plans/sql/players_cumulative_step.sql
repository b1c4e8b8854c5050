SELECT * FROM (
WITH firsts AS (SELECT player_name, min(season) AS first FROM player_seasons GROUP BY 1),
spine AS (
  SELECT player_name, CAST(unnest(generate_series(greatest(first, 1996), 2022)) AS INTEGER) AS current_season
  FROM firsts WHERE first <= 2022),
hist AS (
  SELECT s.player_name, s.current_season,
         list({'season': p.season, 'gp': p.gp, 'pts': p.pts, 'reb': p.reb, 'ast': p.ast}
              ORDER BY p.season) AS season_stats,
         max(p.season) AS last_season,
         arg_max(p.height, p.season) FILTER (WHERE p.height IS NOT NULL) AS height,
         arg_max(p.college, p.season) FILTER (WHERE p.college IS NOT NULL) AS college,
         arg_max(p.country, p.season) FILTER (WHERE p.country IS NOT NULL) AS country,
         arg_max(p.draft_year, p.season) FILTER (WHERE p.draft_year IS NOT NULL) AS draft_year,
         arg_max(p.draft_round, p.season) FILTER (WHERE p.draft_round IS NOT NULL) AS draft_round,
         arg_max(p.draft_number, p.season) FILTER (WHERE p.draft_number IS NOT NULL) AS draft_number
  FROM spine s JOIN player_seasons p
    ON p.player_name = s.player_name AND p.season BETWEEN 1996 AND s.current_season
  GROUP BY s.player_name, s.current_season)
SELECT h.player_name, h.height, h.college, h.country, h.draft_year, h.draft_round,
       h.draft_number, h.season_stats,
       CASE WHEN lp.pts > 20 THEN 'star' WHEN lp.pts > 15 THEN 'good'
            WHEN lp.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(h.current_season - h.last_season AS INTEGER) AS years_since_last_active,
       (h.current_season = h.last_season) AS is_active,
       h.current_season
FROM hist h
JOIN player_seasons lp ON lp.player_name = h.player_name AND lp.season = h.last_season
) WHERE current_season = 2022
