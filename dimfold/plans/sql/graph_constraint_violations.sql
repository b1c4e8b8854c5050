WITH v AS (
SELECT * FROM (
SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away, 'winning_team',
            CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS VARCHAR)
         AS properties
FROM games
)
UNION ALL
SELECT * FROM (
SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', max(player_name), 'number_of_games', count(*),
                        'total_points', sum(pts), 'teams', list_sort(list(DISTINCT team_id)))
            AS VARCHAR) AS properties
FROM game_details GROUP BY player_id
)
UNION ALL
SELECT * FROM (
SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city,
                        'arena', arena, 'year_founded', yearfounded) AS VARCHAR) AS properties
FROM (SELECT DISTINCT ON (team_id) * FROM teams ORDER BY team_id)
)
),
e AS (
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
),
vk AS (SELECT *, concat_ws('|', COALESCE(identifier, ''), COALESCE(type, '')) AS key_text FROM v),
ek AS (SELECT *, concat_ws('|', COALESCE(subject_identifier, ''), COALESCE(subject_type, ''),
                           COALESCE(object_identifier, ''), COALESCE(object_type, ''),
                           COALESCE(edge_type, '')) AS key_text FROM e),
found AS (
  SELECT ek.*,
         EXISTS (SELECT 1 FROM v WHERE v.identifier = ek.subject_identifier AND v.type = ek.subject_type) AS has_subject,
         EXISTS (SELECT 1 FROM v WHERE v.identifier = ek.object_identifier AND v.type = ek.object_type) AS has_object
  FROM ek)
SELECT 'vertices' AS table_name, 'duplicate_key' AS violation, key_text, CAST(count(*) AS BIGINT) AS row_count
FROM vk WHERE identifier IS NOT NULL AND type IS NOT NULL GROUP BY key_text HAVING count(*) > 1
UNION ALL
SELECT 'vertices', 'null_key', key_text, CAST(count(*) AS BIGINT)
FROM vk WHERE identifier IS NULL OR type IS NULL GROUP BY key_text
UNION ALL
SELECT 'vertices', 'bad_domain', key_text, CAST(count(*) AS BIGINT)
FROM vk WHERE type IS NOT NULL AND type NOT IN ('player', 'team', 'game') GROUP BY key_text
UNION ALL
SELECT 'edges', 'duplicate_key', key_text, CAST(count(*) AS BIGINT)
FROM ek WHERE subject_identifier IS NOT NULL AND subject_type IS NOT NULL AND object_identifier IS NOT NULL
  AND object_type IS NOT NULL AND edge_type IS NOT NULL GROUP BY key_text HAVING count(*) > 1
UNION ALL
SELECT 'edges', 'null_key', key_text, CAST(count(*) AS BIGINT)
FROM ek WHERE subject_identifier IS NULL OR subject_type IS NULL OR object_identifier IS NULL
  OR object_type IS NULL OR edge_type IS NULL GROUP BY key_text
UNION ALL
SELECT 'edges', 'bad_domain', key_text, CAST(count(*) AS BIGINT)
FROM ek WHERE edge_type IS NOT NULL
  AND edge_type NOT IN ('plays_against', 'shares_team', 'plays_in', 'plays_on') GROUP BY key_text
UNION ALL
SELECT 'edges', 'dangling', key_text, CAST(count(*) AS BIGINT)
FROM found WHERE NOT has_subject OR NOT has_object GROUP BY key_text
