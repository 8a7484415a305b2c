-- Delivery at five levels of the ad accounts.
SELECT ['ad', 'ad_group', 'campaign', 'platform', 'total']
           [1 + bit_count(grouping(ad_platform, campaign_id, ad_group_id, ad_id))] AS report_level,
       ad_platform, campaign_id, ad_group_id, ad_id, count(*) AS impressions,
       count(DISTINCT anonymous_id) AS reach, count(*) FILTER (was_clicked) AS click_count,
       ifnull(sum(impression_cost), 0) AS spend, click_count / impressions AS click_rate,
       spend::DOUBLE / nullif(click_count, 0) AS cost_per_click,
       1000 * spend::DOUBLE / impressions AS cost_per_thousand
FROM {{landing_ad_impressions}}
GROUP BY ROLLUP (ad_platform, campaign_id, ad_group_id, ad_id)
HAVING count(*) > 0
