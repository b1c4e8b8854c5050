WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT d AS date, CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM h WHERE d < DATE '2023-01-01' GROUP BY d
