-- Each paid campaign's conversions per hundred sessions.
SELECT campaign_name, source, medium, conversion_rate_pct
FROM {{campaign_roi}}
