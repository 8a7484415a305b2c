-- The carts that the stream announces if it gets all rows in one batch.
WITH visits AS (
    SELECT visitor_id AS cookie, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
           first(utm_campaign ORDER BY place) AS first_touch_campaign,
           max(event_timestamp) FILTER (event_type = 'add_to_cart') AS last_cart_at,
           last(account ORDER BY event_timestamp, account) FILTER (account IS NOT NULL) AS last_account
    FROM {{numbered_events events=events_by_cookie}}
    GROUP BY visitor_id, session_number
), checkouts (ids, time) AS (
    SELECT [anonymous_id, account], event_timestamp FROM {{events_by_cookie}} WHERE event_type = 'form_submit'
    UNION ALL
    SELECT [anonymous_id, user_id], conversion_timestamp FROM conversions
    WHERE conversion_type = 'purchase' AND conversion_timestamp >= DATE '$cutoff'
)
SELECT ifnull(last_account, cookie) AS visitor_id, session_start, session_end, first_touch_campaign, last_cart_at
FROM (SELECT *, session_end + to_minutes(2 * $gap_minutes) AS due FROM visits)
WHERE last_cart_at IS NOT NULL
  AND due < (SELECT max(loaded_at) FROM {{landing_web_events}})
  AND NOT EXISTS (FROM checkouts WHERE list_has_any(ids, [cookie, last_account]) AND time BETWEEN last_cart_at AND due)
