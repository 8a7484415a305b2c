-- Events per day by how promptly they arrived.
SELECT event_timestamp::DATE AS event_date,
       CASE WHEN delay < 0 THEN 'ahead' WHEN delay <= 1800 THEN 'on_time' WHEN delay > 1800 THEN 'late'
            ELSE 'unknown' END AS arrival,
       count(*) AS events, count(DISTINCT ifnull(user_id, anonymous_id)) AS visitors,
       max(delay) AS max_delay_seconds
FROM (SELECT *, (epoch_us(loaded_at) - epoch_us(event_timestamp)) / 1e6 AS delay FROM {{landing_web_events}})
GROUP BY ALL
