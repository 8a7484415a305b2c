-- The days from each touchpoint to its conversion.
SELECT conversion_id, session_id, days_before_conversion
FROM {{customer_journeys}}
