SELECT player_name,
       arg_max(height, season) FILTER (WHERE height IS NOT NULL) AS height,
       arg_max(college, season) FILTER (WHERE college IS NOT NULL) AS college,
       arg_max(country, season) FILTER (WHERE country IS NOT NULL) AS country,
       arg_max(draft_year, season) FILTER (WHERE draft_year IS NOT NULL) AS draft_year,
       arg_max(draft_round, season) FILTER (WHERE draft_round IS NOT NULL) AS draft_round,
       arg_max(draft_number, season) FILTER (WHERE draft_number IS NOT NULL) AS draft_number
FROM player_seasons
GROUP BY player_name
