WITH known AS (
  SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, TRY_CAST(event_time AS TIMESTAMP)::DATE AS d
  FROM web_events WHERE user_id IS NOT NULL
), every AS (
  SELECT * FROM known UNION
  SELECT CAST(user_id AS VARCHAR), TRY_CAST(event_time AS TIMESTAMP)::DATE FROM web_events_next WHERE user_id IS NOT NULL
), days AS (
  SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-02-02', INTERVAL 1 DAY))::DATE AS date
), before AS (
  SELECT user_id, list(d ORDER BY d DESC) AS dates_active, date
  FROM known JOIN days ON d BETWEEN DATE '2023-01-01' AND date WHERE date < DATE '2023-02-01' GROUP BY user_id, date
), after AS (
  SELECT user_id, list(d ORDER BY d DESC) AS dates_active, date
  FROM every JOIN days ON d BETWEEN DATE '2023-01-01' AND date GROUP BY user_id, date
)
SELECT * FROM after EXCEPT SELECT * FROM before
