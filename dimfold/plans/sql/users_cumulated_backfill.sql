WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
u AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, d FROM h
      WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT u.user_id, list(u.d ORDER BY u.d DESC) AS dates_active, days.date
FROM u JOIN days ON u.d <= days.date GROUP BY u.user_id, days.date
