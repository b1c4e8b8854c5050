WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
daily AS (SELECT user_id, d, count(*) AS n FROM h
          WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY 1, 2),
slots AS (SELECT u.user_id, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS day
          FROM (SELECT DISTINCT user_id FROM daily) u)
SELECT s.user_id, DATE '2023-01-01' AS month_start, 'site_hits' AS metric_name,
       list(CAST(COALESCE(daily.n, 0) AS FLOAT) ORDER BY s.day) AS metric_array
FROM slots s LEFT JOIN daily ON daily.user_id = s.user_id AND daily.d = s.day
GROUP BY s.user_id
