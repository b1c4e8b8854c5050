WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT DATE '2023-01-01' AS month_start, CAST(31 AS INTEGER) AS array_length,
       CAST(count(DISTINCT user_id) AS BIGINT) AS row_count
FROM h WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'
HAVING count(*) > 0
