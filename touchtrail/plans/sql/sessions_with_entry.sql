-- Sessions, with the address and keyword of their first event beside the stored columns.
WITH visits AS (
    SELECT e.session_id, e.visitor_id, e.session_number, max(e.user_id) AS user_id,
           count(*) AS n, count(DISTINCT e.page_url) AS pages,
           (epoch_us(max(e.event_timestamp)) - epoch_us(min(e.event_timestamp))) / 1e6 AS seconds,
           arg_min(e, e.place) AS head, arg_max(e, e.place) AS tail
    FROM {{numbered_events}} AS e
    GROUP BY ALL
)
SELECT session_id, visitor_id, user_id, session_number,
       head.event_timestamp AS session_start, tail.event_timestamp AS session_end,
       seconds AS session_duration_seconds, n AS event_count, pages AS unique_pages_viewed,
       head.utm_source AS first_touch_source, head.utm_medium AS first_touch_medium,
       head.utm_campaign AS first_touch_campaign, head.referrer_url AS landing_page_referrer,
       tail.utm_source AS last_touch_source, tail.utm_medium AS last_touch_medium,
       tail.utm_campaign AS last_touch_campaign, head.device_type, head.geo_country,
       if(n >= 10 AND seconds > 300, 'high', if(n >= 5 AND seconds > 120, 'medium', 'low'))
           AS engagement_level,
       head.page_url AS entry_url, head.utm_term AS entry_keyword
FROM visits
