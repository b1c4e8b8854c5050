WITH deduped AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST,
      nickname NULLS LAST, start_position NULLS LAST, comment NULLS LAST, min NULLS LAST,
      fgm NULLS LAST, fga NULLS LAST, fg_pct NULLS LAST, fg3m NULLS LAST, fg3a NULLS LAST,
      fg3_pct NULLS LAST, ftm NULLS LAST, fta NULLS LAST, ft_pct NULLS LAST, oreb NULLS LAST,
      dreb NULLS LAST, reb NULLS LAST, ast NULLS LAST, stl NULLS LAST, blk NULLS LAST,
      "TO" NULLS LAST, pf NULLS LAST, pts NULLS LAST, plus_minus NULLS LAST) AS rk
    FROM game_details) WHERE rk = 1),
fact AS (SELECT d.*, g.season FROM deduped d JOIN games g USING (game_id))
SELECT player_id, max(player_name) AS player_name,
       CAST(count(*) FILTER (WHERE pts IS NOT NULL) AS BIGINT) AS games_played,
       CAST(sum(pts) AS BIGINT) AS total_pts, CAST(sum(reb) AS BIGINT) AS total_reb,
       CAST(sum(ast) AS BIGINT) AS total_ast,
       min(season) AS first_season, max(season) AS last_season,
       CAST(count(DISTINCT season) FILTER (WHERE pts IS NOT NULL) AS BIGINT) AS seasons
FROM fact GROUP BY player_id
