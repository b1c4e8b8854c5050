WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
             AND CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
types AS (SELECT DISTINCT device_id, COALESCE(browser_type, 'unknown') AS browser_type FROM devices),
credited AS (SELECT h.user_id, COALESCE(t.browser_type, 'unknown') AS browser_type
             FROM h LEFT JOIN types t ON h.device_id = t.device_id WHERE h.user_id IS NOT NULL)
SELECT 'users_cumulated' AS target, CAST(count(DISTINCT user_id) AS BIGINT) AS row_count FROM h
UNION ALL
SELECT 'user_devices_cumulated', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT user_id, browser_type FROM credited)
UNION ALL
SELECT 'hosts_cumulated', CAST(count(DISTINCT host) AS BIGINT) FROM h
UNION ALL
SELECT 'array_metrics', CAST(count(DISTINCT user_id) AS BIGINT) FROM h
UNION ALL
SELECT 'host_activity_reduced', CAST(count(DISTINCT host) AS BIGINT) FROM h
