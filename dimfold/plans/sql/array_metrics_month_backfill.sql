WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
daily AS (SELECT user_id, d, count(*) AS n FROM h WHERE user_id IS NOT NULL GROUP BY 1, 2),
um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS m FROM daily),
slots AS (SELECT user_id, m, CAST(unnest(generate_series(m, CAST(last_day(m) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM um)
SELECT s.user_id, s.m AS month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(daily.n, 0) AS FLOAT) ORDER BY s.day) AS metric_array
FROM slots s LEFT JOIN daily ON daily.user_id = s.user_id AND daily.d = s.day
GROUP BY s.user_id, s.m
