-- Control totals of the six tables.
WITH totals (table_name, row_count, control_total, earliest, latest) AS (
    SELECT 'landing_web_events', count(*), count(DISTINCT anonymous_id),
           min(event_timestamp), max(event_timestamp)
    FROM {{landing_web_events}}
    UNION ALL
    SELECT 'landing_ad_impressions', count(*), sum(impression_cost),
           min(impression_timestamp), max(impression_timestamp)
    FROM {{landing_ad_impressions}}
    UNION ALL
    SELECT 'landing_conversions', count(*), sum(conversion_value)::DECIMAL(38, 4),
           min(conversion_timestamp), max(conversion_timestamp)
    FROM {{landing_conversions}}
    UNION ALL
    SELECT 'processed_sessions', count(*), sum(event_count)::BIGINT, min(session_start), max(session_start)
    FROM {{processed_sessions}}
    UNION ALL
    SELECT 'customer_journeys', count(*), sum(ad_cost_at_touchpoint),
           min(conversion_timestamp), max(conversion_timestamp)
    FROM {{customer_journeys}}
    UNION ALL
    SELECT 'campaign_roi', count(*), sum(total_ad_spend), NULL, NULL
    FROM {{campaign_roi}}
)
SELECT * REPLACE (ifnull(control_total, 0)::DECIMAL(38, 4) AS control_total) FROM totals
