WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT host, list(DISTINCT d ORDER BY d DESC) AS host_activity_datelist, DATE '2023-01-31' AS date
FROM h WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31' GROUP BY host
