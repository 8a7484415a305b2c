-- The event window of a week ago against today's, per day.
SELECT ifnull(before.event_timestamp, after.event_timestamp)::DATE AS event_date,
       count(before.event_id) AS rows_before,
       count(*) FILTER (before.event_id IS NULL) AS rows_added,
       count(*) FILTER (after.event_id IS NULL) AS rows_expired,
       count(after.event_id) AS rows_after
FROM {{landing_web_events known_on=2024-05-19 cutoff=2024-02-19}} AS before
FULL JOIN {{landing_web_events}} AS after ON before.event_id = after.event_id
GROUP BY ALL
