WITH credits AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films),
y AS (SELECT actorid, year, CAST(count(*) AS BIGINT) AS films,
             avg(CAST(rating AS DOUBLE)) AS avg_rating
      FROM credits GROUP BY actorid, year)
SELECT actorid, year, films, avg_rating,
       CASE WHEN avg_rating > 8 THEN 'star' WHEN avg_rating > 7 THEN 'good'
            WHEN avg_rating > 6 THEN 'average' ELSE 'bad' END AS quality_class
FROM y
