-- One row per conversion and touchpoint, with ad cost and credit.
SELECT conversion_id, conversion_timestamp, conversion_value, session_id, session_start,
       first_touch_source AS touchpoint_source, first_touch_medium AS touchpoint_medium,
       touch.first_touch_campaign AS touchpoint_campaign, device_type, engagement_level,
       k AS touchpoint_position, n AS total_touchpoints, days AS days_before_conversion,
       ad_impressions_count, ad_cost AS ad_cost_at_touchpoint,
       if(k = 1, conversion_value, 0)::DOUBLE AS first_touch_value,
       if(k = n, conversion_value, 0)::DOUBLE AS last_touch_value,
       linear * conversion_value AS linear_attribution_value,
       time_decay * conversion_value AS time_decay_value,
       position_based * conversion_value AS position_based_value,
       if(k = 1, 'acquisition', if(k = n, 'conversion', 'nurture')) AS touchpoint_role
FROM {{weighted_touchpoints}} AS touch
JOIN {{session_ad_cost}} USING (session_id)
