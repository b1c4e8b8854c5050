SELECT season, CAST(rnk AS INTEGER) AS rank, player_name, pts FROM (
  SELECT season, player_name, pts, rank() OVER (PARTITION BY season ORDER BY pts DESC) AS rnk
  FROM player_seasons WHERE pts IS NOT NULL)
WHERE rnk <= 10
