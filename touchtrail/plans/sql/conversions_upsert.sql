-- Today's conversions against those of a week ago.
SELECT after.*,
       CASE WHEN before.conversion_id IS NULL THEN 'inserted'
            WHEN before.loaded_at IS DISTINCT FROM after.loaded_at THEN 'updated'
            ELSE 'unchanged' END AS change,
       before.conversion_value AS previous_value
FROM {{landing_conversions}} AS after
LEFT JOIN {{landing_conversions known_on=2024-05-19}} AS before ON before.conversion_id = after.conversion_id
