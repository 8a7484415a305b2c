-- The newest valid version of each conversion in retention.
SELECT DISTINCT ON (conversion_id) *
FROM conversions
WHERE conversion_timestamp >= DATE '$cutoff' AND (loaded_at IS NULL OR loaded_at::DATE <= DATE '$known_on')
ORDER BY conversion_id, loaded_at DESC NULLS LAST
