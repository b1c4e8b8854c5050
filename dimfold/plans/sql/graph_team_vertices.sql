SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
       CAST(json_object('abbreviation', abbreviation, 'nickname', nickname, 'city', city,
                        'arena', arena, 'year_founded', yearfounded) AS VARCHAR) AS properties
FROM (SELECT DISTINCT ON (team_id) * FROM teams ORDER BY team_id)
