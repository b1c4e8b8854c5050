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
