-- Every converting and every lost path as a list of medium states.
WITH visits AS (
    SELECT *, concat('medium:', first_touch_medium) AS state
    FROM {{processed_sessions}}
    WHERE visitor_id IS NOT NULL
), pairs AS (
    SELECT conversion_id, session_id FROM {{touchpoint_pairs}}
)
SELECT 'conversion' AS outcome, list(state ORDER BY session_start, session_id) AS states
FROM visits JOIN pairs USING (session_id)
GROUP BY conversion_id
UNION ALL
SELECT 'lost', list(state ORDER BY session_start)
FROM visits ANTI JOIN pairs USING (session_id)
GROUP BY visitor_id
