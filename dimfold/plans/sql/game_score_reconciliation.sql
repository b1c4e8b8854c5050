WITH deduped AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      team_abbreviation NULLS LAST, team_city NULLS LAST, player_name NULLS LAST,
      nickname NULLS LAST, start_position NULLS LAST, comment NULLS LAST, min NULLS LAST,
      fgm NULLS LAST, fga NULLS LAST, fg_pct NULLS LAST, fg3m NULLS LAST, fg3a NULLS LAST,
      fg3_pct NULLS LAST, ftm NULLS LAST, fta NULLS LAST, ft_pct NULLS LAST, oreb NULLS LAST,
      dreb NULLS LAST, reb NULLS LAST, ast NULLS LAST, stl NULLS LAST, blk NULLS LAST,
      "TO" NULLS LAST, pf NULLS LAST, pts NULLS LAST, plus_minus NULLS LAST) AS rk
    FROM game_details) WHERE rk = 1),
team_pts AS (SELECT game_id, team_id, sum(COALESCE(pts, 0)) AS pts FROM deduped GROUP BY 1, 2),
g AS (SELECT * FROM games WHERE pts_home IS NOT NULL AND pts_away IS NOT NULL),
box AS (
  SELECT g.game_id, g.pts_home, g.pts_away,
         CAST(COALESCE(sum(t.pts) FILTER (WHERE t.team_id = g.home_team_id), 0) AS BIGINT) AS box_home_pts,
         CAST(COALESCE(sum(t.pts) FILTER (WHERE t.team_id = g.visitor_team_id), 0) AS BIGINT) AS box_away_pts
  FROM g LEFT JOIN team_pts t ON t.game_id = g.game_id
  GROUP BY g.game_id, g.pts_home, g.pts_away)
SELECT game_id, pts_home, box_home_pts, pts_away, box_away_pts FROM box
WHERE box_home_pts <> pts_home OR box_away_pts <> pts_away
