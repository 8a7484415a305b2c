-- Each stage found in turn as the first fitting event after the stage before.
WITH viewing AS (
    SELECT *, min(place) FILTER (event_type = 'page_view') OVER visit AS view_at
    FROM {{numbered_events}}
    WINDOW visit AS (PARTITION BY visitor_id, session_number)
), clicking AS (
    SELECT *, min(place) FILTER (event_type = 'click' AND place > view_at)
                  OVER (PARTITION BY visitor_id, session_number) AS click_at
    FROM viewing
), visits AS (
    SELECT visitor_id, session_number, session_id, view_at, click_at,
           first(utm_campaign ORDER BY place) AS campaign,
           min(event_timestamp) FILTER (event_type = 'form_submit' AND place > click_at) AS submitted_at
    FROM clicking
    GROUP BY ALL
), sales AS (
    SELECT session_id, max(conversion_timestamp) AS sold_at FROM {{conversion_sessions}} GROUP BY ALL
)
SELECT campaign, count(*) AS sessions, count(view_at) AS viewed, count(click_at) AS clicked,
       count(submitted_at) AS submitted, count(*) FILTER (sold_at >= submitted_at) AS converted
FROM visits
LEFT JOIN sales USING (session_id)
GROUP BY ALL
