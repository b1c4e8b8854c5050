WITH decided AS (SELECT * FROM games WHERE home_team_wins IS NOT NULL),
sides AS (
  SELECT home_team_id AS team_id, season, (home_team_wins = 1) AS won FROM decided
  UNION ALL
  SELECT visitor_team_id AS team_id, season, (home_team_wins = 0) AS won FROM decided),
rec AS (SELECT team_id, season, CAST(count(*) FILTER (WHERE won) AS BIGINT) AS wins,
               CAST(count(*) FILTER (WHERE NOT won) AS BIGINT) AS losses
        FROM sides GROUP BY team_id, season),
abbrev AS (SELECT DISTINCT team_id, abbreviation FROM teams)
SELECT r.team_id, r.season, a.abbreviation, r.wins, r.losses,
       CAST(r.wins AS DOUBLE) / CAST(r.wins + r.losses AS DOUBLE) AS win_pct
FROM rec r LEFT JOIN abbrev a USING (team_id)
