WITH dim AS (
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
SELECT h.player_name, a.height, a.college, a.country, a.draft_year, a.draft_round,
       a.draft_number, h.season_stats,
       CASE WHEN lp.pts > 20 THEN 'star' WHEN lp.pts > 15 THEN 'good'
            WHEN lp.pts > 10 THEN 'average' ELSE 'bad' END AS scoring_class,
       CAST(h.current_season - h.last_season AS INTEGER) AS years_since_last_active,
       (h.current_season = h.last_season) AS is_active,
       h.current_season
FROM hist h JOIN attrs a USING (player_name)
JOIN player_seasons lp ON lp.player_name = h.player_name AND lp.season = h.last_season
),
hist AS (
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
,flagged AS (
  SELECT *, CASE WHEN lag(season) OVER w IS NOT NULL
                  AND (lag(scoring_class) OVER w IS DISTINCT FROM scoring_class
                       OR lag(is_active) OVER w IS DISTINCT FROM is_active) THEN 1 ELSE 0 END AS changed
  FROM snap WHERE season <= 2022 WINDOW w AS (PARTITION BY player_name ORDER BY season)),
runs AS (
  SELECT *, sum(changed) OVER (PARTITION BY player_name ORDER BY season ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged)
SELECT player_name, scoring_class, is_active, CAST(min(season) AS INTEGER) AS start_season,
       CAST(max(season) AS INTEGER) AS end_season, CAST(2022 AS INTEGER) AS current_season
FROM runs GROUP BY player_name, run, scoring_class, is_active
),
dk AS (SELECT *, concat_ws('|', COALESCE(player_name, ''), COALESCE(CAST(current_season AS VARCHAR), '')) AS key_text FROM dim),
hk AS (SELECT *, concat_ws('|', COALESCE(player_name, ''), COALESCE(CAST(start_season AS VARCHAR), '')) AS key_text FROM hist)
SELECT 'players' AS table_name, 'duplicate_key' AS violation, key_text, CAST(count(*) AS BIGINT) AS row_count
FROM dk WHERE player_name IS NOT NULL AND current_season IS NOT NULL GROUP BY key_text HAVING count(*) > 1
UNION ALL
SELECT 'players', 'null_key', key_text, CAST(count(*) AS BIGINT)
FROM dk WHERE player_name IS NULL OR current_season IS NULL GROUP BY key_text
UNION ALL
SELECT 'players', 'bad_domain', key_text, CAST(count(*) AS BIGINT)
FROM dk WHERE scoring_class IS NOT NULL AND scoring_class NOT IN ('star', 'good', 'average', 'bad')
GROUP BY key_text
UNION ALL
SELECT 'players_scd', 'duplicate_key', key_text, CAST(count(*) AS BIGINT)
FROM hk WHERE player_name IS NOT NULL AND start_season IS NOT NULL GROUP BY key_text HAVING count(*) > 1
UNION ALL
SELECT 'players_scd', 'null_key', key_text, CAST(count(*) AS BIGINT)
FROM hk WHERE player_name IS NULL OR start_season IS NULL GROUP BY key_text
UNION ALL
SELECT 'players_scd', 'bad_domain', key_text, CAST(count(*) AS BIGINT)
FROM hk WHERE scoring_class IS NOT NULL AND scoring_class NOT IN ('star', 'good', 'average', 'bad')
GROUP BY key_text
