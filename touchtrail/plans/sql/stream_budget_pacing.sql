-- Current impressions per campaign and day, against the budget.
SELECT campaign_id, impression_timestamp::DATE AS spend_date, count(*) AS impressions,
       count(*) FILTER (was_clicked) AS click_count, ifnull(sum(impression_cost), 0) AS spend,
       daily_budget, spend > daily_budget AS over_budget
FROM {{landing_ad_impressions}}
LEFT JOIN ad_campaigns USING (campaign_id)
GROUP BY campaign_id, spend_date, daily_budget
