-- Each paid campaign's linear revenue per unit spent.
SELECT campaign_name, source, medium, roas_linear
FROM {{campaign_roi}}
