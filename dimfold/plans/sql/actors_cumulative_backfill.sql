WITH credits AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films),
firsts AS (SELECT actorid, min(year) AS first FROM credits GROUP BY 1),
spine AS (
  SELECT actorid, CAST(unnest(generate_series(greatest(first, 1970), 2021)) AS INTEGER) AS current_year
  FROM firsts WHERE first <= 2021),
hist AS (
  SELECT s.actorid, s.current_year,
         list({'year': c.year, 'film': c.film, 'votes': c.votes, 'rating': c.rating, 'filmid': c.filmid}
              ORDER BY c.year, c.filmid) AS films,
         max(c.year) AS last_year
  FROM spine s JOIN credits c ON c.actorid = s.actorid AND c.year BETWEEN 1970 AND s.current_year
  GROUP BY s.actorid, s.current_year),
yearly AS (SELECT actorid, year, max(actor) AS actor, avg(CAST(rating AS DOUBLE)) AS r
           FROM credits GROUP BY actorid, year)
SELECT h.actorid, y.actor, h.films,
       CASE WHEN y.r > 8 THEN 'star' WHEN y.r > 7 THEN 'good' WHEN y.r > 6 THEN 'average'
            ELSE 'bad' END AS quality_class,
       (h.last_year = h.current_year) AS is_active, h.current_year
FROM hist h JOIN yearly y ON y.actorid = h.actorid AND y.year = h.last_year
