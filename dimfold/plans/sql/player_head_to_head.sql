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
  SELECT a.player_id AS s, b.player_id AS o, a.pts AS sp, b.pts AS op
  FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
                          AND a.player_name <> b.player_name
  WHERE a.team_abbreviation IS DISTINCT FROM b.team_abbreviation
     OR a.team_abbreviation IS NULL OR b.team_abbreviation IS NULL),
agg AS (SELECT s, o, count(*) AS n, sum(sp) AS sp, sum(op) AS op FROM pairs GROUP BY s, o),
both_ways AS (
  SELECT s AS player_id, o AS opponent_id, n, sp AS pp, op AS opp FROM agg
  UNION ALL
  SELECT o AS player_id, s AS opponent_id, n, op AS pp, sp AS opp FROM agg),
names AS (SELECT player_id, max(player_name) AS player_name FROM game_details GROUP BY player_id)
SELECT b.player_id, b.opponent_id, p.player_name, q.player_name AS opponent_name,
       CAST(b.n AS BIGINT) AS num_games, CAST(b.pp AS BIGINT) AS player_points,
       CAST(b.opp AS BIGINT) AS opponent_points
FROM both_ways b LEFT JOIN names p ON p.player_id = b.player_id
LEFT JOIN names q ON q.player_id = b.opponent_id
