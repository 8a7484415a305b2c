-- Each paid campaign's spend per conversion.
SELECT campaign_name, source, medium, cost_per_conversion
FROM {{campaign_roi}}
