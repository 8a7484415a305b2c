-- The journey rows behind each line of the report, totalled by conversion.
SELECT r.campaign_name, r.source, r.medium, conversion_id, r.performance_tier,
       c.conversion_timestamp, c.conversion_type, c.conversion_value, c.order_id,
       count(*) AS touchpoints, min(touchpoint_position) AS first_position, max(touchpoint_position) AS last_position,
       sum(ad_cost_at_touchpoint) AS ad_spend,
       sum(linear_attribution_value) AS linear_revenue, sum(time_decay_value) AS time_decay_revenue
FROM {{customer_journeys}}
JOIN {{landing_conversions}} AS c USING (conversion_id)
JOIN {{campaign_roi}} AS r ON r.campaign_name = touchpoint_campaign
    AND r.source IS NOT DISTINCT FROM touchpoint_source AND r.medium IS NOT DISTINCT FROM touchpoint_medium
GROUP BY ALL
