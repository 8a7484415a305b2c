-- Each touchpoint's place in its journey.
SELECT conversion_id, session_id, touchpoint_position
FROM {{customer_journeys}}
