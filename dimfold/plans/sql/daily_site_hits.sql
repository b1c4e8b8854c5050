WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT user_id, d AS date, CAST(count(*) AS BIGINT) AS num_site_hits
FROM h WHERE user_id IS NOT NULL GROUP BY user_id, d
