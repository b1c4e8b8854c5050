WITH kept AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST,
      nickname NULLS LAST, start_position NULLS LAST, comment NULLS LAST, min NULLS LAST,
      fgm NULLS LAST, fga NULLS LAST, fg_pct NULLS LAST, fg3m NULLS LAST, fg3a NULLS LAST,
      fg3_pct NULLS LAST, ftm NULLS LAST, fta NULLS LAST, ft_pct NULLS LAST, oreb NULLS LAST,
      dreb NULLS LAST, reb NULLS LAST, ast NULLS LAST, stl NULLS LAST, blk NULLS LAST,
      "TO" NULLS LAST, pf NULLS LAST, pts NULLS LAST, plus_minus NULLS LAST) AS rk
    FROM game_details) WHERE rk = 1),
fact AS (
  SELECT k.player_id, g.season, k.pts, k.reb, k.ast,
         CAST(CASE WHEN len(string_split(k.min, ':')) = 1 THEN TRY_CAST(k.min AS DOUBLE)
                   ELSE TRY_CAST(string_split(k.min, ':')[1] AS DOUBLE)
                        + TRY_CAST(string_split(k.min, ':')[2] AS DOUBLE) / 60.0 END AS FLOAT) AS minutes
  FROM kept k JOIN games g USING (game_id))
SELECT player_id, season, CAST(count(*) AS BIGINT) AS games_played,
       avg(CAST(pts AS DOUBLE)) AS pts_per_game, avg(CAST(reb AS DOUBLE)) AS reb_per_game,
       avg(CAST(ast AS DOUBLE)) AS ast_per_game, avg(CAST(minutes AS DOUBLE)) AS minutes_per_game
FROM fact WHERE pts IS NOT NULL GROUP BY player_id, season
