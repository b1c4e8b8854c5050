WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
types AS (SELECT DISTINCT device_id, COALESCE(browser_type, 'unknown') AS browser_type FROM devices),
credited AS (
  SELECT h.*, COALESCE(t.browser_type, 'unknown') AS browser_type
  FROM h LEFT JOIN types t ON h.device_id = t.device_id)
SELECT CAST(user_id AS VARCHAR) AS user_id, browser_type,
       list(DISTINCT d ORDER BY d DESC) AS device_activity_datelist, DATE '2023-01-31' AS date
FROM credited WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
GROUP BY user_id, browser_type
