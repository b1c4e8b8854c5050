WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT host, CAST(date_trunc('month', d) AS DATE) AS month, CAST(count(*) AS BIGINT) AS hits,
       CAST(count(DISTINCT user_id) AS BIGINT) AS visitors
FROM h GROUP BY host, date_trunc('month', d)
