-- The audience sizes that audience_overlap_approx estimates.
WITH audiences AS (
    SELECT campaign_id, list(DISTINCT anonymous_id) AS cookies
    FROM {{landing_ad_impressions}}
    WHERE anonymous_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, len(a.cookies) AS reach_a,
       len(b.cookies) AS reach_b, len(list_distinct(a.cookies || b.cookies)) AS combined_reach,
       reach_a + reach_b - combined_reach AS shared_reach
FROM audiences AS a
JOIN audiences AS b ON a.campaign_id < b.campaign_id
