-- Each session with the impressions served during it.
SELECT visitor_id, session_number, session_id, first_touch_campaign,
       count(impression_id) AS ad_impressions_count, sum(impression_cost) AS ad_cost
FROM {{processed_sessions}}
LEFT JOIN {{landing_ad_impressions}}
       ON anonymous_id = visitor_id AND impression_timestamp BETWEEN session_start AND session_end
GROUP BY ALL
