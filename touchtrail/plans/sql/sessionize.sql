-- The number of the session that each event falls into.
SELECT event_id, visitor_id, session_number
FROM {{sessionized_events}}
