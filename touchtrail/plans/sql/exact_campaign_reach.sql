-- The distinct counts that campaign_reach_approx estimates.
SELECT ['campaign_week', 'campaign', 'week', 'total'][1 + grouping(campaign_id, week_start)] AS report_level,
       campaign_id, week_start, count(*) AS impressions, count(DISTINCT anonymous_id) AS reach,
       count(DISTINCT anonymous_id) FILTER (was_clicked) AS clicker_reach
FROM (SELECT *, date_trunc('week', impression_timestamp)::DATE AS week_start FROM {{landing_ad_impressions}})
GROUP BY CUBE (campaign_id, week_start)
HAVING count(*) > 0
