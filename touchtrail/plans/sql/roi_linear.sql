-- Each paid campaign's return in percent under linear credit.
SELECT campaign_name, source, medium, roi_pct_linear
FROM {{campaign_roi}}
