-- Landed events filed under their cookie even when logged in, and timed no later than their load.
SELECT * REPLACE (ifnull(anonymous_id, user_id) AS user_id, least(event_timestamp, loaded_at) AS event_timestamp),
       user_id AS account
FROM {{landing_web_events}}
WHERE ifnull(anonymous_id, user_id) IS NOT NULL
