SELECT url, referrer, user_id, device_id, host, event_time, CAST(count(*) AS BIGINT) AS copies
FROM web_events GROUP BY ALL HAVING count(*) > 1
