SELECT DISTINCT actorid, filmid, year, film, votes, rating
FROM actor_films WHERE year BETWEEN 1970 AND 2021
