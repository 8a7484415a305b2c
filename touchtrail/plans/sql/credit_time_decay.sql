-- Each touchpoint's credit when weight fades with the days before the conversion.
SELECT conversion_id, session_id, time_decay_value
FROM {{customer_journeys}}
