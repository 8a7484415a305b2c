-- The campaign report.
WITH paid AS (
    SELECT *, total_ad_spend::DOUBLE AS spend FROM {{campaign_touchpoints}} WHERE spend > 0
)
SELECT campaign AS campaign_name, touchpoint_source AS source, touchpoint_medium AS medium,
       traffic.* EXCLUDE (campaign), total_conversions, total_touchpoints,
       100 * total_conversions / total_sessions AS conversion_rate_pct,
       total_ad_spend, spend / total_conversions AS cost_per_conversion, COLUMNS('_revenue'),
       100 * (linear_attribution_revenue - spend) / spend AS roi_pct_linear,
       100 * (time_decay_revenue - spend) / spend AS roi_pct_time_decay,
       linear_attribution_revenue / spend AS roas_linear,
       avg_touchpoints_per_conversion, avg_days_to_conversion,
       acquisition_touchpoints, nurture_touchpoints, conversion_touchpoints,
       CASE WHEN roi_pct_linear > 200 THEN 'excellent' WHEN roi_pct_linear > 100 THEN 'good'
            WHEN roi_pct_linear > 0 THEN 'profitable' ELSE 'needs_optimization' END AS performance_tier
FROM paid
JOIN {{campaign_sessions}} AS traffic ON campaign = touchpoint_campaign
