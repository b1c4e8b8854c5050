WITH h AS (SELECT *, CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS d FROM web_events
           WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL)
SELECT host, d AS date, CAST(count(*) AS BIGINT) AS hits FROM h GROUP BY host, d
