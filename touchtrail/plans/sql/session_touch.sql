-- Each session's account, and what it takes from its first and its last event.
SELECT visitor_id, session_number, user_id, COLUMNS('_touch_|referrer'), device_type, geo_country
FROM {{processed_sessions}}
