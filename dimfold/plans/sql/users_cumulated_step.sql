WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT CAST(user_id AS VARCHAR) AS user_id, list(DISTINCT d ORDER BY d DESC) AS dates_active,
       DATE '2023-01-31' AS date
FROM h WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
GROUP BY user_id
