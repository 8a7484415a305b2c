-- Booked value per day against credited and reported value.
WITH credited AS (
    SELECT conversion_id, count(*) AS touches,
           sum(COLUMNS('(first_touch|last_touch|linear_attribution|time_decay|position_based)_value'))
               AS "\1_revenue",
           sum(linear_attribution_value) FILTER (campaign_name IS NOT NULL) AS reported
    FROM {{customer_journeys}}
    LEFT JOIN {{campaign_roi}}
           ON campaign_name = touchpoint_campaign
          AND source IS NOT DISTINCT FROM touchpoint_source AND medium IS NOT DISTINCT FROM touchpoint_medium
    GROUP BY ALL
)
SELECT conversion_timestamp::DATE AS conversion_date, count(*) AS conversions,
       ifnull(sum(conversion_value), 0) AS booked_value,
       count(*) FILTER (touches IS NULL) AS unattributed_conversions,
       ifnull(sum(conversion_value) FILTER (touches IS NULL), 0) AS unattributed_value,
       coalesce(sum(COLUMNS('_revenue')), 0),
       0.2 * ifnull(sum(conversion_value) FILTER (touches = 2), 0)::DOUBLE AS two_touch_shortfall,
       ifnull(sum(reported), 0) AS reported_linear_revenue
FROM {{landing_conversions}}
LEFT JOIN credited USING (conversion_id)
GROUP BY ALL
