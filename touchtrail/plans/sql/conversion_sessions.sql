-- Each conversion with the session that it happened in or just after.
SELECT sale.* EXCLUDE (product_ids, source_session_id, loaded_at), session_id, session_start,
       COLUMNS('first_touch_')
FROM {{landing_conversions}} AS sale
LEFT JOIN {{processed_sessions}}
       ON visitor_id = ifnull(sale.user_id, anonymous_id)
      AND conversion_timestamp BETWEEN session_start AND session_end + to_minutes(5)
