WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
u AS (SELECT DISTINCT host, d FROM h WHERE d BETWEEN DATE '2023-01-01' AND DATE '2023-01-31'),
b AS (SELECT host,
             CAST(sum(CASE WHEN DATE '2023-01-31' - d BETWEEN 0 AND 29
                               THEN CAST(1 AS BIGINT) << (29 - (DATE '2023-01-31' - d))
                               ELSE 0 END) AS BIGINT) AS datelist_int
      FROM u GROUP BY host)
SELECT host, datelist_int, lpad(bin(datelist_int), 30, '0') AS datelist_bits,
       (datelist_int & 1073741823) <> 0 AS dim_is_monthly_active,
       (datelist_int & 1065353216) <> 0 AS dim_is_weekly_active,
       (datelist_int & 536870912) <> 0 AS dim_is_daily_active
FROM b
