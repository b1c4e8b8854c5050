WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
months AS (SELECT DISTINCT host, CAST(date_trunc('month', d) AS DATE) AS m FROM h),
days AS (SELECT host, CAST(unnest(generate_series(m, CAST(last_day(m) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
         FROM months),
daily AS (SELECT host, d AS date, count(*) AS hits, count(DISTINCT user_id) AS uv FROM h GROUP BY 1, 2)
SELECT days.host, days.date, CAST(COALESCE(daily.hits, 0) AS BIGINT) AS hits,
       CAST(COALESCE(daily.uv, 0) AS BIGINT) AS unique_visitors
FROM days LEFT JOIN daily USING (host, date)
