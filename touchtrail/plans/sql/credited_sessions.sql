-- Sessions with the number of journeys that hold them, and their linear credit.
SELECT *
FROM {{sessions_with_entry}}
LEFT JOIN (
    SELECT session_id, count(*) AS journeys, sum(linear * conversion_value) AS credit
    FROM {{weighted_touchpoints}}
    GROUP BY ALL
) USING (session_id)
