WITH kept AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY
      team_id, team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST,
      nickname NULLS LAST, start_position NULLS LAST, comment NULLS LAST, min NULLS LAST,
      fgm NULLS LAST, fga NULLS LAST, fg_pct NULLS LAST, fg3m NULLS LAST, fg3a NULLS LAST,
      fg3_pct NULLS LAST, ftm NULLS LAST, fta NULLS LAST, ft_pct NULLS LAST, oreb NULLS LAST,
      dreb NULLS LAST, reb NULLS LAST, ast NULLS LAST, stl NULLS LAST, blk NULLS LAST,
      "TO" NULLS LAST, pf NULLS LAST, pts NULLS LAST, plus_minus NULLS LAST) AS rk
    FROM game_details) WHERE rk = 1)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(game_id AS VARCHAR) AS object_identifier, 'game' AS object_type, 'plays_in' AS edge_type,
       CAST(json_object('start_position', start_position, 'pts', pts, 'team_id', team_id,
                        'team_abbreviation', team_abbreviation) AS VARCHAR) AS properties
FROM kept
