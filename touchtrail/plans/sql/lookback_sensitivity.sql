-- Credit per medium with the journeys rebuilt under four lookbacks.
SELECT lookback_days, touchpoint_medium AS medium, count(*) AS touchpoints,
       count(DISTINCT conversion_id) AS conversions,
       coalesce(sum(COLUMNS('(first_touch|last_touch|linear_attribution|time_decay|position_based)_value')), 0)
           AS "\1_revenue"
FROM (
    SELECT 1::BIGINT AS lookback_days, * FROM {{customer_journeys lookback_days=1}}
    UNION ALL
    SELECT 7, * FROM {{customer_journeys lookback_days=7}}
    UNION ALL
    SELECT 30, * FROM {{customer_journeys lookback_days=30}}
    UNION ALL
    SELECT 90, * FROM {{customer_journeys lookback_days=90}}
)
GROUP BY ALL
