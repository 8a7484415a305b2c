-- The seconds between each event and its visitor's previous one.
SELECT event_id, seconds_since_last_event
FROM {{sessionized_events}}
