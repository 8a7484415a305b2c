-- Each session's start, end and number of events.
SELECT visitor_id, session_number, session_start, session_end, event_count
FROM {{processed_sessions}}
