-- Linear revenue against billed spend per campaign tag.
WITH billed AS (
    SELECT nullif(utm_campaign, '') AS tag, count(*) AS served, sum(impression_cost) AS cost
    FROM {{landing_ad_impressions}} LEFT JOIN ad_campaigns USING (campaign_id)
    GROUP BY ALL
), earned AS (
    SELECT nullif(touchpoint_campaign, '') AS tag, sum(1 / total_touchpoints) AS sales,
           sum(linear_attribution_value) AS revenue
    FROM {{customer_journeys}}
    GROUP BY ALL
)
SELECT ifnull(billed.tag, earned.tag) AS campaign_name, ifnull(served, 0) AS impressions,
       ifnull(cost, 0) AS billed_spend, ifnull(sales, 0) AS credited_conversions,
       ifnull(revenue, 0) AS linear_revenue,
       if(cost > 0, 100 * (linear_revenue - cost) / cost, NULL) AS roi_pct,
       if(cost > 0, linear_revenue / cost, NULL) AS roas,
       billed_spend / sales AS cost_per_conversion
FROM billed
FULL JOIN earned ON billed.tag IS NOT DISTINCT FROM earned.tag
