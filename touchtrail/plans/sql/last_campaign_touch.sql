-- Each conversion with its last touchpoint that has a campaign, or else its last.
WITH chosen AS (
    SELECT DISTINCT ON (conversion_id) *, ifnull(touchpoint_campaign <> '', false) AS tagged
    FROM {{customer_journeys}}
    ORDER BY conversion_id, tagged DESC, touchpoint_position DESC
)
SELECT conversion_id, sale.conversion_value,
       CASE tagged WHEN true THEN 'campaign' WHEN false THEN 'no_campaign' ELSE 'unattributed' END AS basis,
       session_id, touchpoint_source, touchpoint_medium, touchpoint_campaign, days_before_conversion,
       total_touchpoints - touchpoint_position AS skipped_touchpoints
FROM {{landing_conversions}} AS sale
LEFT JOIN chosen USING (conversion_id)
