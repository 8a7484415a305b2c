-- Each event's visitor: its account, or else its cookie.
SELECT event_id, visitor_id
FROM {{sessionized_events}}
