-- Each session's length in seconds.
SELECT visitor_id, session_number, session_duration_seconds
FROM {{processed_sessions}}
