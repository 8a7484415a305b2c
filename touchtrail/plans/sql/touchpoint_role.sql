-- Whether each touchpoint acquires, nurtures or converts.
SELECT conversion_id, session_id, touchpoint_role
FROM {{customer_journeys}}
