SELECT game_id, team_id, player_id, CAST(count(*) AS BIGINT) AS row_count
FROM game_details GROUP BY game_id, team_id, player_id HAVING count(*) > 1
