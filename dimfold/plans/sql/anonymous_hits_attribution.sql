WITH h AS (SELECT * REPLACE (TRY_CAST(event_time AS TIMESTAMP) AS event_time) FROM web_events WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
k AS (SELECT device_id, event_time AS last_seen, min(user_id) AS attributed_user_id FROM h
      WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY ALL)
SELECT h.url, h.host, h.device_id, h.event_time, k.attributed_user_id, k.last_seen
FROM (SELECT * FROM h WHERE user_id IS NULL) h ASOF LEFT JOIN k ON h.device_id = k.device_id AND h.event_time >= k.last_seen
