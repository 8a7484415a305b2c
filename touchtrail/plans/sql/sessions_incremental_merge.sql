-- Today's sessions against those of a week ago.
SELECT unnest(if(after.session_start IS NULL, before, after)),
       CASE WHEN before.session_start IS NULL THEN 'inserted'
            WHEN after.session_start IS NULL THEN 'deleted'
            WHEN before.event_count <> after.event_count THEN 'updated'
            WHEN before.session_number <> after.session_number THEN 'renumbered'
            ELSE 'unchanged' END AS change
FROM {{processed_sessions known_on=2024-05-19}} AS before
FULL JOIN {{processed_sessions}} AS after
       ON before.visitor_id IS NOT DISTINCT FROM after.visitor_id AND before.session_start = after.session_start
