-- Each event with its session and its place in it.
SELECT event_id, visitor_id, event_timestamp, pause AS seconds_since_last_event, session_number, session_id,
       row_number() OVER (PARTITION BY visitor_id, session_number ORDER BY place) AS event_position
FROM {{numbered_events}}
