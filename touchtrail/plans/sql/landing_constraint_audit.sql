-- Violations of the landing tables' rules, from one row per cell of each feed.
WITH cells AS (
    SELECT 'web_events' AS feed, * FROM (SELECT COLUMNS(*)::VARCHAR FROM web_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ad_impressions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM ad_impressions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'conversions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM conversions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), judged AS (
    SELECT *, column_name IN ('event_timestamp', 'impression_timestamp', 'conversion_timestamp') AS is_time,
           CASE WHEN column_name IN ('page_title', 'utm_term', 'utm_content') THEN 200
                WHEN column_name IN ('utm_source', 'utm_medium', 'utm_campaign', 'geo_city', 'placement')
                    THEN 100
                WHEN column_name = 'ip_address' THEN 45
                WHEN column_name IN ('ad_platform', 'ad_format') THEN 30
                WHEN column_name = 'device_type' THEN 20
                WHEN column_name NOT IN ('page_url', 'referrer_url', 'user_agent', 'product_ids') THEN 50
           END AS width
    FROM cells
), ids (feed, column_name, copies, versions) AS (
    SELECT 'web_events', 'event_id', count(*), count(DISTINCT e) FROM web_events AS e GROUP BY event_id
    UNION ALL
    SELECT 'ad_impressions', 'impression_id', count(*), count(DISTINCT i)
    FROM ad_impressions AS i GROUP BY impression_id
    UNION ALL
    SELECT 'conversions', 'conversion_id', count(*), count(DISTINCT c)
    FROM conversions AS c GROUP BY conversion_id
), findings (feed, rule, column_name, amount) AS (
    SELECT feed, 'missing', column_name, 1 FROM judged
    WHERE cell IS NULL AND (is_time OR column_name = 'campaign_id')
    UNION ALL
    SELECT feed, 'expired', column_name, 1 FROM judged WHERE is_time AND cell < '$cutoff'
    UNION ALL
    SELECT feed, 'too_long', column_name, 1 FROM judged WHERE length(cell) > width
    UNION ALL
    SELECT feed, 'repeated_key', column_name, copies - 1 FROM ids WHERE copies > 1
    UNION ALL
    SELECT feed, 'conflicting_key', column_name, 1 FROM ids WHERE versions > 1
)
SELECT feed, rule, column_name, sum(amount)::BIGINT AS violations, feed_rows
FROM findings
JOIN (SELECT feed, sum(copies)::BIGINT AS feed_rows FROM ids GROUP BY feed) USING (feed)
GROUP BY ALL
