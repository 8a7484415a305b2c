-- The newest valid version of each impression in retention.
SELECT DISTINCT ON (impression_id) *
FROM ad_impressions
WHERE impression_timestamp >= DATE '$cutoff'
  AND campaign_id IS NOT NULL
  AND (loaded_at IS NULL OR loaded_at::DATE <= DATE '$known_on')
ORDER BY impression_id, loaded_at DESC NULLS LAST
