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
fact AS (SELECT d.*, (d.team_id = g.home_team_id) AS at_home
         FROM deduped d JOIN games g USING (game_id))
SELECT player_name AS dim_player_name, at_home AS dim_is_playing_at_home,
       CAST(count(*) AS BIGINT) AS num_games, CAST(sum(pts) AS BIGINT) AS total_points,
       CAST(count(*) FILTER (WHERE COALESCE(contains(comment, 'NWT'), false)) AS BIGINT) AS bailed,
       CAST(count(*) FILTER (WHERE COALESCE(contains(comment, 'NWT'), false)) AS DOUBLE)
         / CAST(count(*) AS DOUBLE) AS bailed_per
FROM fact GROUP BY player_name, at_home
