WITH h AS (SELECT * REPLACE (TRY_CAST(event_time AS TIMESTAMP) AS event_time) FROM web_events WHERE TRY_CAST(event_time AS TIMESTAMP) IS NOT NULL),
s AS (SELECT user_id, min(event_time) AS signup FROM h WHERE user_id IS NOT NULL AND split_part(url, '?', 1) = '/signup' GROUP BY user_id),
t AS (SELECT user_id, event_time, min(referrer) AS referrer FROM h JOIN s USING (user_id)
      WHERE referrer IS NOT NULL AND event_time <= signup GROUP BY user_id, event_time),
e AS (SELECT user_id, arg_min(referrer, event_time) AS first_r, arg_max(referrer, event_time) AS last_r FROM t GROUP BY user_id),
r AS (SELECT coalesce(first_r, 'direct') AS f, coalesce(last_r, 'direct') AS l FROM s LEFT JOIN e USING (user_id)),
u AS (SELECT f AS referrer, 1 AS f, 0 AS l FROM r UNION ALL SELECT l, 0, 1 FROM r)
SELECT referrer, CAST(sum(f) AS BIGINT) AS first_touch_signups, CAST(sum(l) AS BIGINT) AS last_touch_signups FROM u GROUP BY referrer
