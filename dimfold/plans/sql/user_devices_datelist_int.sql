WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
types AS (SELECT DISTINCT device_id, COALESCE(browser_type, 'unknown') AS browser_type FROM devices),
credited AS (
  SELECT h.*, COALESCE(t.browser_type, 'unknown') AS browser_type
  FROM h LEFT JOIN types t ON h.device_id = t.device_id),
u AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS user_id, browser_type, d FROM credited
      WHERE user_id IS NOT NULL AND d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
b AS (SELECT user_id, browser_type,
             CAST(sum(CASE WHEN DATE '2023-01-31' - d BETWEEN 0 AND 29
                               THEN CAST(1 AS BIGINT) << (29 - (DATE '2023-01-31' - d))
                               ELSE 0 END) AS BIGINT) AS datelist_int
      FROM u GROUP BY user_id, browser_type)
SELECT user_id, browser_type, datelist_int, lpad(bin(datelist_int), 30, '0') AS datelist_bits,
       (datelist_int & 1065353216) <> 0 AS dim_is_weekly_active
FROM b
