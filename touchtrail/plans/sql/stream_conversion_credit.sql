-- A drained stream leaves the credits of the batch journeys.
SELECT conversion_id, session_id, conversion_value, touchpoint_campaign, touchpoint_position, total_touchpoints,
       COLUMNS('(first_touch|last_touch|linear_attribution|time_decay|position_based)_value'), touchpoint_role
FROM {{customer_journeys}}
