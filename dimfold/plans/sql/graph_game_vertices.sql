SELECT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
       CAST(json_object('pts_home', pts_home, 'pts_away', pts_away, 'winning_team',
            CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS VARCHAR)
         AS properties
FROM games
