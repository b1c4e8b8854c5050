SELECT url, referrer, user_id, device_id, host, TRY_CAST(event_time AS TIMESTAMP) AS event_time,
       CAST(TRY_CAST(event_time AS TIMESTAMP) AS DATE) AS event_date
FROM web_events WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL
