-- Session rows per instant and set of event attributes.
WITH instants AS (
    SELECT visitor_id, session_number, user_id, event_timestamp AS instant,
           count(*) AS n, count(DISTINCT page_url) AS pages,
           [utm_source, utm_medium, utm_campaign, referrer_url, device_type, geo_country] AS attributes
    FROM {{numbered_events}}
    GROUP BY ALL
)
SELECT DISTINCT visit.* REPLACE (
    instants.user_id AS user_id, instant AS session_start, instant AS session_end,
    0::DOUBLE AS session_duration_seconds, n AS event_count, pages AS unique_pages_viewed,
    'low' AS engagement_level
)
FROM instants
JOIN {{processed_sessions}} AS visit
  ON visit.visitor_id IS NOT DISTINCT FROM instants.visitor_id
 AND visit.session_number = instants.session_number
