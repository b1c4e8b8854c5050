WITH deduped AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST,
      nickname NULLS LAST, start_position NULLS LAST, comment NULLS LAST, min NULLS LAST,
      fgm NULLS LAST, fga NULLS LAST, fg_pct NULLS LAST, fg3m NULLS LAST, fg3a NULLS LAST,
      fg3_pct NULLS LAST, ftm NULLS LAST, fta NULLS LAST, ft_pct NULLS LAST, oreb NULLS LAST,
      dreb NULLS LAST, reb NULLS LAST, ast NULLS LAST, stl NULLS LAST, blk NULLS LAST,
      "TO" NULLS LAST, pf NULLS LAST, pts NULLS LAST, plus_minus NULLS LAST) AS rk
    FROM game_details) WHERE rk = 1)
SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, d.game_id AS dim_game_id,
       d.team_id AS dim_team_id, d.player_id AS dim_player_id, d.player_name AS dim_player_name,
       d.start_position AS dim_start_position, (d.team_id = g.home_team_id) AS dim_is_playing_at_home,
       COALESCE(contains(d.comment, 'DNP'), false) AS dim_did_not_play,
       COALESCE(contains(d.comment, 'DND'), false) AS dim_did_not_dress,
       COALESCE(contains(d.comment, 'NWT'), false) AS dim_not_with_team,
       CAST(CASE WHEN len(string_split(d.min, ':')) = 1 THEN TRY_CAST(d.min AS DOUBLE)
                 ELSE TRY_CAST(string_split(d.min, ':')[1] AS DOUBLE)
                      + TRY_CAST(string_split(d.min, ':')[2] AS DOUBLE) / 60.0 END AS FLOAT) AS m_minutes,
       d.fgm AS m_fgm, d.fga AS m_fga, d.fg3m AS m_fg3m, d.fg3a AS m_fg3a, d.ftm AS m_ftm,
       d.fta AS m_fta, d.oreb AS m_oreb, d.dreb AS m_dreb, d.reb AS m_reb, d.ast AS m_ast,
       d.stl AS m_stl, d.blk AS m_blk, d."TO" AS m_turnovers, d.pf AS m_pf, d.pts AS m_pts,
       d.plus_minus AS m_plus_minus
FROM deduped d JOIN games g ON g.game_id = d.game_id
