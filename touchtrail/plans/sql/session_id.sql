-- Each session's surrogate key.
SELECT visitor_id, session_number, session_id
FROM {{processed_sessions}}
