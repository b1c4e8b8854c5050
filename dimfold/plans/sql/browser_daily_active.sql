WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
types AS (SELECT DISTINCT device_id, COALESCE(browser_type, 'unknown') AS browser_type FROM devices),
credited AS (
  SELECT h.*, COALESCE(t.browser_type, 'unknown') AS browser_type
  FROM h LEFT JOIN types t ON h.device_id = t.device_id)
SELECT browser_type, d AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) AS BIGINT) AS hits
FROM credited WHERE user_id IS NOT NULL GROUP BY browser_type, d
