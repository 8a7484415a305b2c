-- Each paid campaign's return in percent under time-decay credit.
SELECT campaign_name, source, medium, roi_pct_time_decay
FROM {{campaign_roi}}
