WITH h AS (SELECT host, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS day, user_id
           FROM (SELECT * FROM web_events UNION ALL SELECT * FROM web_events_next) WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
d AS (SELECT CAST(g AS DATE) AS date FROM generate_series(DATE '2023-01-01', DATE '2023-02-02', INTERVAL 1 DAY) t(g))
SELECT host, date, count(DISTINCT CASE WHEN day = date THEN user_id END) AS daily_visitors,
       count(DISTINCT CASE WHEN day > date - 7 THEN user_id END) AS weekly_visitors,
       count(DISTINCT user_id) AS monthly_visitors
FROM h JOIN d ON day <= date AND day > date - 30 GROUP BY host, date
