-- The sessions that four batches of lookups find.
WITH stored AS (
    SELECT visitor_id, session_number, session_id, user_id, session_start, first_touch_campaign, event_count
    FROM {{processed_sessions}}
), recent AS (
    SELECT * FROM {{landing_conversions}} WHERE conversion_timestamp >= DATE '$as_of' - 6
)
SELECT 'visitor' AS lookup, * FROM stored WHERE visitor_id IN (SELECT anonymous_id FROM recent)
UNION ALL
SELECT 'user', * FROM stored WHERE user_id IN (SELECT user_id FROM recent)
UNION ALL
SELECT 'start', * FROM stored WHERE session_start >= DATE '$as_of' - 6
UNION ALL
SELECT 'campaign', * FROM stored
WHERE first_touch_campaign IN (SELECT utm_campaign FROM ad_campaigns WHERE ad_format = 'video')
