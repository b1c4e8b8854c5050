WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
daily AS (SELECT host, d, count(*) AS n, count(DISTINCT user_id) AS uv FROM h
          WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY 1, 2),
slots AS (SELECT x.host, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS day
          FROM (SELECT DISTINCT host FROM daily) x)
SELECT DATE '2023-01-01' AS month, s.host,
       list(CAST(COALESCE(daily.n, 0) AS BIGINT) ORDER BY s.day) AS hit_array,
       list(CAST(COALESCE(daily.uv, 0) AS BIGINT) ORDER BY s.day) AS unique_visitors
FROM slots s LEFT JOIN daily ON daily.host = s.host AND daily.d = s.day
GROUP BY s.host
