-- Sessions cut from events with borrowed logins.
WITH loans AS (
    SELECT session_id, count(borrowed) AS lent
    FROM {{numbered_events events=events_with_borrowed_logins}}
    GROUP BY ALL
)
SELECT visitor_id, session_number, user_id, session_start, session_end, event_count,
       ifnull(lent, 0) AS stitched_events, COLUMNS('first_touch_'), engagement_level
FROM {{processed_sessions events=events_with_borrowed_logins}}
LEFT JOIN loans USING (session_id)
