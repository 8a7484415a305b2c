-- Each session's engagement: high, medium or low.
SELECT visitor_id, session_number, engagement_level
FROM {{processed_sessions}}
