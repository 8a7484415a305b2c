-- Each touchpoint's credit when the last takes all.
SELECT conversion_id, session_id, last_touch_value
FROM {{customer_journeys}}
