WITH firsts AS (SELECT player_name, min(season) AS first FROM player_seasons GROUP BY 1),
spine AS (
  SELECT player_name, CAST(unnest(generate_series(greatest(first, 1996), 2022)) AS INTEGER) AS current_season
  FROM firsts WHERE first <= 2022),
hist AS (
  SELECT s.player_name, s.current_season,
         list({'season': p.season, 'gp': p.gp, 'pts': p.pts, 'reb': p.reb, 'ast': p.ast}
              ORDER BY p.season) AS season_stats,
         max(p.season) AS last_season
  FROM spine s JOIN player_seasons p
    ON p.player_name = s.player_name AND p.season BETWEEN 1996 AND s.current_season
  GROUP BY s.player_name, s.current_season),
attrs AS (
  SELECT player_name, max(height) AS height, max(college) AS college, max(country) AS country,
         max(draft_year) AS draft_year, max(draft_round) AS draft_round,
         max(draft_number) AS draft_number
  FROM player_seasons GROUP BY player_name)
SELECT * FROM (SELECT h.player_name, a.height, a.college, a.country, a.draft_year, a.draft_round,
       a.draft_number, h.season_stats,
       CASE WHEN lp.pts > 20 THEN 'star' WHEN lp.pts > 15 THEN 'good'
            WHEN lp.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(h.current_season - h.last_season AS INTEGER) AS years_since_last_active,
       (h.current_season = h.last_season) AS is_active,
       h.current_season
FROM hist h JOIN attrs a USING (player_name)
JOIN player_seasons lp ON lp.player_name = h.player_name AND lp.season = h.last_season) WHERE current_season = 2001 AND player_name IN ('Corin Bababa', 'Garrick Bababa', 'Hollis Bababa', 'Jório Bababa', 'corin bababa', 'Nobody Known')
