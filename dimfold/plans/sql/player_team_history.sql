WITH belonged AS (
  SELECT player_id, team_id, season, count(DISTINCT game_id) AS games
  FROM game_details JOIN (SELECT DISTINCT game_id, season FROM games) USING (game_id)
  GROUP BY player_id, team_id, season
), runs AS (
  SELECT *, season - row_number() OVER (PARTITION BY player_id, team_id ORDER BY season) AS run FROM belonged
), names AS (
  SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY player_id
), abbreviations AS (
  SELECT team_id, max(abbreviation) AS team_abbreviation FROM teams GROUP BY team_id
)
SELECT player_id, player_name, team_id, team_abbreviation, min(season)::INT AS start_season,
  max(season)::INT AS end_season, sum(games)::BIGINT AS num_games
FROM runs JOIN names USING (player_id) LEFT JOIN abbreviations USING (team_id)
GROUP BY player_id, player_name, team_id, team_abbreviation, run
