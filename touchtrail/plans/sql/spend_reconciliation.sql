-- Billed spend per ad campaign against what sessions and journeys see of it.
WITH charges AS (
    SELECT session_id, count(*) AS times FROM {{touchpoint_pairs}} GROUP BY ALL
)
SELECT campaign_id, count(*) AS impressions, ifnull(sum(impression_cost), 0) AS billed_spend,
       ifnull(sum(impression_cost) FILTER (session_id IS NOT NULL), 0) AS in_session_spend,
       ifnull(sum(impression_cost) FILTER (times > 0), 0) AS journey_spend_once,
       ifnull(sum(impression_cost * times), 0) AS journey_spend_charged
FROM {{landing_ad_impressions}}
LEFT JOIN {{processed_sessions}}
       ON anonymous_id = visitor_id AND impression_timestamp BETWEEN session_start AND session_end
LEFT JOIN charges USING (session_id)
GROUP BY ALL
