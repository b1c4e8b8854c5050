WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
months AS (SELECT DISTINCT CAST(date_trunc('month', d) AS DATE) AS m FROM h WHERE user_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(m, CAST(last_day(m) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
         FROM months),
daily AS (SELECT d AS date, count(*) AS hits FROM h WHERE user_id IS NOT NULL GROUP BY 1)
SELECT 'site_hits' AS metric_name, days.date, CAST(COALESCE(daily.hits, 0) AS DOUBLE) AS total
FROM days LEFT JOIN daily USING (date)
