-- Each touchpoint's credit when the first and the last take most.
SELECT conversion_id, session_id, position_based_value
FROM {{customer_journeys}}
