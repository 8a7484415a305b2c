-- Conversions without a touchpoint, and why.
WITH first_visits AS (
    SELECT conversion_id, min(session_start) AS first_visit
    FROM {{landing_conversions}} AS sale
    JOIN {{processed_sessions}} AS visit ON sale.user_id = visit.user_id OR anonymous_id = visitor_id
    GROUP BY ALL
)
SELECT conversion_id, user_id, anonymous_id, conversion_timestamp, conversion_type, conversion_value,
       CASE WHEN user_id IS NULL AND anonymous_id IS NULL THEN 'no_identity'
            WHEN first_visit IS NULL THEN 'no_sessions'
            WHEN first_visit > conversion_timestamp THEN 'only_later_sessions'
            ELSE 'outside_lookback' END AS reason
FROM {{landing_conversions}}
LEFT JOIN first_visits USING (conversion_id)
WHERE conversion_id NOT IN (SELECT conversion_id FROM {{touchpoint_pairs}})
