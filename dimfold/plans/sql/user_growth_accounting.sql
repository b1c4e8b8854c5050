WITH active AS (
  SELECT DISTINCT user_id, TRY_CAST(event_time AS TIMESTAMP)::DATE AS d FROM web_events WHERE user_id IS NOT NULL
), days AS (
  SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-01-31', INTERVAL 1 DAY))::DATE AS date
), users AS (
  SELECT date, user_id, min(d) AS first_day, bool_or(d = date) AS today, bool_or(d = date - 1) AS yesterday
  FROM days LEFT JOIN active ON d BETWEEN DATE '2023-01-01' AND date GROUP BY date, user_id
)
SELECT date,
  count(*) FILTER (today AND first_day = date) AS new_users,
  count(*) FILTER (today AND yesterday) AS retained_users,
  count(*) FILTER (today AND NOT yesterday AND first_day < date) AS resurrected_users,
  count(*) FILTER (NOT today AND yesterday) AS churned_users,
  count(*) FILTER (NOT today AND NOT yesterday) AS stale_users
FROM users GROUP BY date
