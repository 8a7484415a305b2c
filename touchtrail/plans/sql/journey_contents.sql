-- Each journey as one row, with its touchpoints less their floating-point columns.
SELECT conversion_id, count(*) AS touchpoints, sum(ad_cost_at_touchpoint) AS ad_cost,
       any_value(conversion_value) AS amount, list(touch ORDER BY touchpoint_position) AS contents
FROM (
    SELECT * EXCLUDE (days_before_conversion, first_touch_value, last_touch_value,
                      linear_attribution_value, time_decay_value, position_based_value)
    FROM {{customer_journeys}}
) AS touch
GROUP BY ALL
