-- Revenue and conversions per source, medium and model.
WITH credited AS (
    SELECT first_touch_source AS source, first_touch_medium AS medium, model,
           ifnull(sum(share * conversion_value), 0) AS revenue, sum(share) AS credited_conversions,
           sum(conversion_value) FILTER (k = n) AS closed
    FROM {{weighted_touchpoints}}
    UNPIVOT (share FOR model IN (first_touch, last_touch, linear, time_decay, position_based))
    GROUP BY ALL
)
SELECT * EXCLUDE (closed),
       revenue / nullif(round(sum(revenue) OVER (PARTITION BY model), 4), 0) AS revenue_share,
       revenue / nullif(closed, 0) AS ratio_to_last_touch
FROM credited
