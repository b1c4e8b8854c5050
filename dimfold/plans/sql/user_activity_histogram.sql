WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
u AS (SELECT DISTINCT user_id, d FROM h
      WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
n AS (SELECT user_id, count(*) FILTER (WHERE d >= DATE '2023-01-02') AS active_days FROM u GROUP BY user_id)
SELECT CAST(active_days AS INTEGER) AS active_days, CAST(count(*) AS BIGINT) AS users
FROM n GROUP BY active_days
