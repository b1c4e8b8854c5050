WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
u AS (SELECT DISTINCT user_id, d FROM h
      WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
f AS (SELECT user_id, bool_or(d = DATE '2023-01-31') AS daily,
             bool_or(d >= DATE '2023-01-25') AS weekly,
             bool_or(d >= DATE '2023-01-02') AS monthly
      FROM u GROUP BY user_id)
SELECT DATE '2023-01-31' AS date, CAST(count(*) FILTER (WHERE daily) AS BIGINT) AS daily_active,
       CAST(count(*) FILTER (WHERE weekly) AS BIGINT) AS weekly_active,
       CAST(count(*) FILTER (WHERE monthly) AS BIGINT) AS monthly_active
FROM f
