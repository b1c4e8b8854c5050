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
  SELECT DISTINCT a.player_id AS s, b.player_id AS o,
         CASE WHEN a.team_abbreviation = b.team_abbreviation THEN 'shares_team'
              ELSE 'plays_against' END AS t
  FROM kept a JOIN kept b ON a.game_id = b.game_id AND a.player_id > b.player_id
                          AND a.player_name <> b.player_name),
ends AS (SELECT s AS id, t FROM pairs UNION ALL SELECT o AS id, t FROM pairs)
SELECT id AS player_id, CAST(count(*) FILTER (WHERE t = 'shares_team') AS BIGINT) AS teammates,
       CAST(count(*) FILTER (WHERE t = 'plays_against') AS BIGINT) AS opponents
FROM ends GROUP BY id
