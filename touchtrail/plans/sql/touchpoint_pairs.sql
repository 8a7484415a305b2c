-- Each conversion with the sessions of its account or cookie that start in its lookback.
SELECT conversion_id, session_id, visitor_id, conversion_timestamp, session_start,
       if(sale.user_id = visit.user_id, if(anonymous_id = visitor_id, 'both', 'user'), 'cookie') AS matched_on
FROM {{landing_conversions}} AS sale
JOIN {{processed_sessions}} AS visit ON sale.user_id = visit.user_id OR anonymous_id = visitor_id
WHERE session_start BETWEEN conversion_timestamp - to_days($lookback_days) AND conversion_timestamp
