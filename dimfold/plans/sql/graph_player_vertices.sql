SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
       CAST(json_object('player_name', max(player_name), 'number_of_games', count(*),
                        'total_points', sum(pts), 'teams', list_sort(list(DISTINCT team_id)))
            AS VARCHAR) AS properties
FROM game_details GROUP BY player_id
