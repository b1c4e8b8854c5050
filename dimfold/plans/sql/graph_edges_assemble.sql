SELECT * FROM (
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
)
UNION ALL
SELECT * FROM (
WITH kept AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, game_id ORDER BY
      team_id, team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST,
      nickname NULLS LAST, start_position NULLS LAST, comment NULLS LAST, min NULLS LAST,
      fgm NULLS LAST, fga NULLS LAST, fg_pct NULLS LAST, fg3m NULLS LAST, fg3a NULLS LAST,
      fg3_pct NULLS LAST, ftm NULLS LAST, fta NULLS LAST, ft_pct NULLS LAST, oreb NULLS LAST,
      dreb NULLS LAST, reb NULLS LAST, ast NULLS LAST, stl NULLS LAST, blk NULLS LAST,
      "TO" NULLS LAST, pf NULLS LAST, pts NULLS LAST, plus_minus NULLS LAST) AS rk
    FROM game_details) WHERE rk = 1),
pairs AS (
  SELECT a.player_id AS s, b.player_id AS o,
         CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team'
              ELSE 'plays_against' END AS t, a.pts AS sp, b.pts AS op
  FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
                          AND a.player_name <> b.player_name),
agg AS (SELECT s, o, t, count(*) AS num_games, sum(sp) AS subject_points, sum(op) AS object_points
        FROM pairs GROUP BY s, o, t)
SELECT CAST(s AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(o AS VARCHAR) AS object_identifier, 'player' AS object_type, t AS edge_type,
       CAST(json_object('num_games', num_games, 'subject_points', subject_points,
                        'object_points', object_points) AS VARCHAR) AS properties
FROM agg
)
UNION ALL
SELECT * FROM (
WITH rows AS (SELECT d.player_id, d.team_id, d.game_id, g.season
              FROM game_details d JOIN games g USING (game_id)),
agg AS (SELECT player_id, team_id, min(season) AS first_season, max(season) AS last_season,
               count(DISTINCT game_id) AS num_games FROM rows GROUP BY 1, 2)
SELECT CAST(player_id AS VARCHAR) AS subject_identifier, 'player' AS subject_type,
       CAST(team_id AS VARCHAR) AS object_identifier, 'team' AS object_type,
       'plays_on' AS edge_type,
       CAST(json_object('first_season', first_season, 'last_season', last_season,
                        'num_games', num_games) AS VARCHAR) AS properties
FROM agg
)
