WITH credits AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films
                 WHERE year BETWEEN 1970 AND 2021),
ranked AS (
  SELECT actorid, rating,
         row_number() OVER (PARTITION BY actorid ORDER BY year, filmid) AS first_rank,
         row_number() OVER (PARTITION BY actorid ORDER BY year DESC, filmid DESC) AS last_rank
  FROM credits)
SELECT f.actorid, f.rating AS first_rating, l.rating AS latest_rating,
       CASE WHEN f.rating IS NULL OR l.rating IS NULL THEN NULL
            WHEN f.rating = 0 THEN 1.0
            ELSE CAST(l.rating AS DOUBLE) / CAST(f.rating AS DOUBLE) END AS ratio
FROM ranked f JOIN ranked l ON f.actorid = l.actorid AND l.last_rank = 1
WHERE f.first_rank = 1
