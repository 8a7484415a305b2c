-- Four weekly campaign reports, each from the rows known on its date.
SELECT report_date, campaign_name, source, medium, total_sessions, total_conversions, total_ad_spend,
       linear_attribution_revenue, time_decay_revenue, roi_pct_linear, performance_tier
FROM (
    SELECT DATE '2024-05-05' AS report_date, * FROM {{campaign_roi known_on=2024-05-05 cutoff=2024-02-05}}
    UNION ALL
    SELECT DATE '2024-05-12', * FROM {{campaign_roi known_on=2024-05-12 cutoff=2024-02-12}}
    UNION ALL
    SELECT DATE '2024-05-19', * FROM {{campaign_roi known_on=2024-05-19 cutoff=2024-02-19}}
    UNION ALL
    SELECT DATE '2024-05-26', * FROM {{campaign_roi known_on=2024-05-26 cutoff=2024-02-26}}
)
