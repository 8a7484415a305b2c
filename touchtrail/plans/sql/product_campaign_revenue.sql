-- Credit per product and campaign.
WITH items AS (
    SELECT conversion_id, unnest(product_ids) AS product_id, list_count(product_ids) AS basket
    FROM {{landing_conversions}}
)
SELECT product_id, touchpoint_campaign AS campaign_name, count(DISTINCT conversion_id) AS conversions,
       sum(1 / total_touchpoints) AS credited_units,
       ifnull(sum(linear_attribution_value / basket), 0) AS linear_revenue,
       ifnull(sum(time_decay_value / basket), 0) AS time_decay_revenue
FROM {{customer_journeys}}
JOIN items USING (conversion_id)
WHERE product_id IS NOT NULL
GROUP BY ALL
