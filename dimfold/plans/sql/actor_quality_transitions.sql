WITH credits AS (SELECT DISTINCT ON (actorid, filmid) * FROM actor_films WHERE year BETWEEN 1970 AND 2021),
yearly AS (SELECT actorid, year, avg(CAST(rating AS DOUBLE)) AS r FROM credits GROUP BY 1, 2),
firsts AS (SELECT actorid, min(year) AS first FROM yearly GROUP BY 1),
spine AS (SELECT actorid, CAST(unnest(generate_series(greatest(first, 1970), 2021)) AS INTEGER) AS y
          FROM firsts WHERE first <= 2021),
marked AS (
  SELECT s.actorid, s.y,
         max(yr.year) OVER (PARTITION BY s.actorid ORDER BY s.y ROWS UNBOUNDED PRECEDING) AS last_year
  FROM spine s LEFT JOIN yearly yr ON yr.actorid = s.actorid AND yr.year = s.y),
snap AS (
  SELECT m.actorid, m.y,
         CASE WHEN yr.r > 8 THEN 'star' WHEN yr.r > 7 THEN 'good' WHEN yr.r > 6 THEN 'average'
              ELSE 'bad' END AS quality_class,
         (m.last_year = m.y) AS is_active
  FROM marked m JOIN yearly yr ON yr.actorid = m.actorid AND yr.year = m.last_year),
flagged AS (
  SELECT *, CASE WHEN lag(y) OVER w IS NOT NULL
                  AND (lag(quality_class) OVER w IS DISTINCT FROM quality_class
                       OR lag(is_active) OVER w IS DISTINCT FROM is_active) THEN 1 ELSE 0 END AS changed
  FROM snap WINDOW w AS (PARTITION BY actorid ORDER BY y)),
runs AS (
  SELECT actorid, quality_class, is_active, min(y) AS lo, max(y) AS hi FROM (
    SELECT *, sum(changed) OVER (PARTITION BY actorid ORDER BY y ROWS UNBOUNDED PRECEDING) AS run
    FROM flagged) GROUP BY actorid, run, quality_class, is_active),
pairs AS (SELECT lag(quality_class) OVER (PARTITION BY actorid ORDER BY lo) AS from_class,
                 quality_class AS to_class,
                 lag(lo) OVER (PARTITION BY actorid ORDER BY lo) AS prev_lo
          FROM runs)
SELECT from_class, to_class, CAST(count(*) AS BIGINT) AS transitions
FROM pairs WHERE prev_lo IS NOT NULL GROUP BY from_class, to_class
