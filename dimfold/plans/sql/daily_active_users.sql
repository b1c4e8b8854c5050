WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, d AS date_active FROM h WHERE user_id IS NOT NULL
