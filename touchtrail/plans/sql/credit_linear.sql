-- Each touchpoint's credit when all share alike.
SELECT conversion_id, session_id, linear_attribution_value
FROM {{customer_journeys}}
