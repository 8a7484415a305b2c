-- One profile per visitor.
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY visitor_id, device_type) AS on_device FROM {{credited_sessions}}
), sales AS (
    SELECT visitor_id, count(DISTINCT conversion_id) AS sold FROM {{touchpoint_pairs}} GROUP BY ALL
)
SELECT visitor_id, min(session_start) AS first_seen, max(session_end) AS last_seen, count(*) AS sessions,
       sum(event_count)::BIGINT AS events,
       arg_min(first_touch_campaign, session_start) FILTER (first_touch_campaign <> '') AS first_campaign,
       arg_max(first_touch_campaign, session_start) FILTER (first_touch_campaign <> '') AS last_campaign,
       first(device_type ORDER BY on_device DESC, device_type) FILTER (device_type IS NOT NULL) AS main_device,
       ifnull(any_value(sold), 0) AS conversions, ifnull(sum(credit), 0) AS linear_revenue,
       cume_dist() OVER (ORDER BY sum(event_count)) AS activity_percentile
FROM visits
LEFT JOIN sales USING (visitor_id)
WHERE visitor_id IS NOT NULL
GROUP BY visitor_id
