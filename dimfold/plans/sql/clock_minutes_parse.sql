SELECT min,
       CASE WHEN len(string_split(min, ':')) = 1 THEN TRY_CAST(min AS DOUBLE)
            ELSE TRY_CAST(string_split(min, ':')[1] AS DOUBLE)
                 + TRY_CAST(string_split(min, ':')[2] AS DOUBLE) / 60.0 END AS minutes
FROM (SELECT DISTINCT min FROM game_details WHERE min IS NOT NULL)
