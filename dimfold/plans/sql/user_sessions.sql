WITH hits AS (
  SELECT user_id, TRY_CAST(event_time AS TIMESTAMP) AS t FROM web_events WHERE user_id IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY user_id ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM hits WHERE t IS NOT NULL
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM flagged
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS hits
FROM numbered GROUP BY user_id, visit
