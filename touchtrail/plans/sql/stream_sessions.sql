-- A drained stream leaves the batch sessions, without their numbers.
SELECT * EXCLUDE (session_id, session_number) FROM {{processed_sessions}}
