-- The traffic that each campaign opened.
SELECT first_touch_campaign AS campaign, count(*) AS total_sessions,
       count(DISTINCT visitor_id) AS unique_visitors, avg(session_duration_seconds) AS avg_session_duration,
       count(*) FILTER (engagement_level = 'high') AS high_engagement_sessions
FROM {{processed_sessions}}
GROUP BY ALL
HAVING campaign IS NOT NULL
