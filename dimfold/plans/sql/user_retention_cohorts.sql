WITH u AS (
  SELECT DISTINCT user_id, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
  WHERE user_id IS NOT NULL AND TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
    AND CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
c AS (SELECT user_id, min(d) AS cohort_date FROM u GROUP BY user_id)
SELECT c.cohort_date, CAST(u.d - c.cohort_date AS INTEGER) AS days_since, CAST(count(*) AS BIGINT) AS users
FROM u JOIN c USING (user_id) GROUP BY c.cohort_date, u.d - c.cohort_date
