-- Each conversion paired with all sessions of its person in the lookback.
WITH persons AS {{identity_graph}},
visits AS (
    SELECT * FROM {{processed_sessions}} JOIN persons ON identifier = visitor_id
), sales AS (
    SELECT * FROM {{landing_conversions}} LEFT JOIN persons ON identifier = ifnull(user_id, anonymous_id)
), direct AS (
    SELECT conversion_id, count(*) AS touches FROM {{touchpoint_pairs}} GROUP BY ALL
)
SELECT conversion_id, sales.person_id, count(session_id) AS touchpoints,
       ifnull(touches, 0) AS direct_touchpoints,
       first(session_id ORDER BY session_start, session_id) AS first_session_id,
       first(first_touch_campaign ORDER BY session_start, session_id) AS first_campaign,
       last(session_id ORDER BY session_start, session_id) AS last_session_id,
       last(first_touch_campaign ORDER BY session_start, session_id) AS last_campaign
FROM sales
LEFT JOIN direct USING (conversion_id)
LEFT JOIN visits
       ON visits.person_id = sales.person_id
      AND session_start BETWEEN conversion_timestamp - to_days($lookback_days) AND conversion_timestamp
GROUP BY ALL
