WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
daily AS (SELECT host, d, count(*) AS n, count(DISTINCT user_id) AS uv FROM h GROUP BY 1, 2),
hm AS (SELECT DISTINCT host, CAST(date_trunc('month', d) AS DATE) AS m FROM daily),
slots AS (SELECT host, m, CAST(unnest(generate_series(m, CAST(last_day(m) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM hm)
SELECT s.m AS month, s.host,
       list(CAST(COALESCE(daily.n, 0) AS BIGINT) ORDER BY s.day) AS hit_array,
       list(CAST(COALESCE(daily.uv, 0) AS BIGINT) ORDER BY s.day) AS unique_visitors
FROM slots s LEFT JOIN daily ON daily.host = s.host AND daily.d = s.day
GROUP BY s.m, s.host
