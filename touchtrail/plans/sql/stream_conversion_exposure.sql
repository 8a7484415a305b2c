-- Every version of a conversion matched with every version of the impressions of the day before.
SELECT conversion_id, count(DISTINCT impression_id) AS impressions, count(DISTINCT campaign_id) AS campaigns,
       min(impression_timestamp) AS first_impression_at, max(impression_timestamp) AS last_impression_at
FROM (
    SELECT conversion_id, conversion_timestamp, unnest([anonymous_id, user_id]) AS viewer
    FROM conversions
    WHERE conversion_timestamp >= DATE '$cutoff'
)
LEFT JOIN (SELECT * FROM ad_impressions WHERE impression_timestamp >= DATE '$cutoff' AND campaign_id IS NOT NULL)
       ON anonymous_id = viewer
      AND impression_timestamp BETWEEN conversion_timestamp - to_hours(24) AND conversion_timestamp
GROUP BY ALL
