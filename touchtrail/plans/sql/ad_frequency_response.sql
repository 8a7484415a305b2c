-- Delivery by the number of impressions that the cookie had of the campaign in the week before.
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY anonymous_id, campaign_id ORDER BY impression_timestamp RANGE INTERVAL 7 DAY PRECEDING
    ) AS frequency
    FROM {{landing_ad_impressions}}
    WHERE anonymous_id IS NOT NULL
)
SELECT campaign_id, frequency, count(*) AS impressions, count(DISTINCT anonymous_id) AS cookies,
       count(*) FILTER (was_clicked) AS click_count, click_count / impressions AS click_rate,
       ifnull(sum(impression_cost), 0) AS spend
FROM counted
GROUP BY 1, 2
