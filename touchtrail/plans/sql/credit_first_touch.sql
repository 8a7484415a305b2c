-- Each touchpoint's credit when the first takes all.
SELECT conversion_id, session_id, first_touch_value
FROM {{customer_journeys}}
