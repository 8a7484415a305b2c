-- Landed events with visitor, place in the visitor's history, the pause before them, and session.
WITH paused AS (
    SELECT *,
           row_number() OVER history AS place,
           (epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER history) / 1e6 AS pause
    FROM (SELECT *, ifnull(user_id, anonymous_id) AS visitor_id FROM {{$events}})
    WINDOW history AS (PARTITION BY visitor_id ORDER BY event_timestamp, event_id)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > 60 * $gap_minutes) OVER so_far AS session_number
    FROM paused
    WINDOW so_far AS (PARTITION BY visitor_id ORDER BY place)
)
SELECT * REPLACE (md5(visitor_id || '-' || session_number) AS session_id) FROM numbered
