-- The number of touchpoints in each touchpoint's journey.
SELECT conversion_id, session_id, total_touchpoints
FROM {{customer_journeys}}
