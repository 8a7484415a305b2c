-- Journey rows totalled per campaign, source and medium.
SELECT touchpoint_campaign, touchpoint_source, touchpoint_medium,
       count(DISTINCT conversion_id) AS total_conversions, count(DISTINCT session_id) AS total_touchpoints,
       sum(ad_cost_at_touchpoint) AS total_ad_spend,
       sum(COLUMNS('(first_touch|last_touch|linear_attribution|time_decay|position_based)_value'))
           AS "\1_revenue",
       avg(journey.total_touchpoints) AS avg_touchpoints_per_conversion,
       avg(days_before_conversion) AS avg_days_to_conversion,
       count(*) FILTER (touchpoint_position = 1) AS acquisition_touchpoints,
       count(*) FILTER (touchpoint_position NOT IN (1, journey.total_touchpoints)) AS nurture_touchpoints,
       count(*) - acquisition_touchpoints - nurture_touchpoints AS conversion_touchpoints
FROM {{customer_journeys}} AS journey
WHERE touchpoint_campaign <> ''
GROUP BY 1, 2, 3
