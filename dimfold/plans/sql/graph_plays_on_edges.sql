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
