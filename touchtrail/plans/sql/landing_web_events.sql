-- Each event in retention, once.
SELECT DISTINCT *
FROM web_events
WHERE event_timestamp >= DATE '$cutoff' AND (loaded_at IS NULL OR loaded_at::DATE <= DATE '$known_on')
