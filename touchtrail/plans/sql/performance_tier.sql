-- Each paid campaign's tier by its return.
SELECT campaign_name, source, medium, performance_tier
FROM {{campaign_roi}}
