-- Session statistics with the events recut under five inactivity limits.
SELECT gap_minutes, engagement_level, count(*) AS sessions, sum(event_count)::BIGINT AS events,
       count(*) FILTER (event_count = 1) AS single_event_sessions,
       count(*) FILTER (first_touch_campaign <> '') AS campaign_sessions,
       avg(session_duration_seconds) AS avg_duration_seconds,
       max(session_duration_seconds) AS max_duration_seconds
FROM (
    SELECT 5::BIGINT AS gap_minutes, * FROM {{processed_sessions gap_minutes=5}}
    UNION ALL
    SELECT 15, * FROM {{processed_sessions gap_minutes=15}}
    UNION ALL
    SELECT 30, * FROM {{processed_sessions gap_minutes=30}}
    UNION ALL
    SELECT 60, * FROM {{processed_sessions gap_minutes=60}}
    UNION ALL
    SELECT 120, * FROM {{processed_sessions gap_minutes=120}}
)
GROUP BY ALL
