SELECT actorid, filmid, CAST(count(*) AS BIGINT) AS row_count
FROM actor_films GROUP BY actorid, filmid HAVING count(*) > 1
