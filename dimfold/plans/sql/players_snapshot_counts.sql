WITH firsts AS (SELECT player_name, min(season) AS first FROM player_seasons GROUP BY 1)
SELECT CAST(s.season AS INTEGER) AS current_season, CAST(count(*) AS BIGINT) AS row_count
FROM firsts f JOIN (SELECT unnest(generate_series(1996, 2022)) AS season) s ON f.first <= s.season
GROUP BY s.season
