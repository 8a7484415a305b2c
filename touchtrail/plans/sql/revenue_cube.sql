-- Journey totals for every subset of week, medium and device.
SELECT grouping(week_start, medium, device_type) AS rolled_up, week_start, medium, device_type,
       count(*) AS touchpoints, count(DISTINCT conversion_id) AS conversions,
       count(DISTINCT session_id) AS sessions,
       coalesce(sum(COLUMNS('(first_touch|last_touch|linear_attribution|time_decay|position_based)_value')), 0)
           AS "\1_revenue"
FROM (
    SELECT *, date_trunc('week', conversion_timestamp)::DATE AS week_start, touchpoint_medium AS medium
    FROM {{customer_journeys}}
)
GROUP BY CUBE (week_start, medium, device_type)
HAVING count(*) > 0
