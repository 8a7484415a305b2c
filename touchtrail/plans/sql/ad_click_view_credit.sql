-- Each conversion with its last click within 30 days, or else its last view within one.
WITH sales AS {{landing_conversions}},
ads AS {{landing_ad_impressions}},
touches AS (
    SELECT *, 'click' AS kind, click_timestamp AS touch_timestamp, to_days(30) AS reach
    FROM ads WHERE was_clicked
    UNION ALL
    SELECT *, 'view', impression_timestamp, to_days(1) FROM ads
)
SELECT DISTINCT ON (conversion_id) conversion_id, conversion_value, ifnull(kind, 'none') AS basis,
       impression_id, campaign_id, ad_platform, touch_timestamp
FROM sales
LEFT JOIN touches
       ON touches.anonymous_id = sales.anonymous_id
      AND conversion_timestamp BETWEEN touch_timestamp AND touch_timestamp + reach
ORDER BY conversion_id, kind, touch_timestamp DESC, impression_id DESC
